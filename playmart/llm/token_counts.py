"""Count SentencePiece tokens without materializing the token sequence."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from playmart.llm.columns import restore_columns, set_aside
from playmart.llm.pieces import SEGMENT_CACHE_SIZE, Vocabulary
from playmart.llm.workers import BoundedCache, make_arrow_udf

_NO_MATCH = (-1, None)


def count_tokens(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, each text's token count under the model at ``model_path``.

    Null and empty texts have 0 tokens, and invalid UTF-8 bytes are replaced with U+FFFD. Texts are
    never truncated. As in the tokenizer, ties are broken by preferring the longer final piece. Rows
    are counted independently, without a shuffle. An existing ``n_tokens`` column is overwritten.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())
    count_udf = make_arrow_udf(
        docs.sparkSession,
        TokenCounter.count,
        "bigint",
        prepare=lambda: _get_token_counter(model.value),
    )
    df = set_aside(docs, n_tokens=count_udf(make_valid_utf8(col(text).cast("string"))))
    return restore_columns(df, docs, "n_tokens")


class TokenCounter:
    """A Viterbi search that tracks each path's token count instead of a backpointer.

    An Aho-Corasick automaton finds all vocabulary matches in one pass. States are kept in a sliding
    window bounded by the maximum piece length.
    """

    def __init__(self, model: bytes):
        self._vocabulary = Vocabulary(model)
        self._automaton = ahocorasick.Automaton()
        for piece, score in self._vocabulary.scores.items():
            self._automaton.add_word(piece, (piece, score))
        self._automaton.make_automaton()
        self._segment_counts = BoundedCache(self._count_segment, SEGMENT_CACHE_SIZE)

    def count(self, text: str | None) -> int:
        """Return the number of tokens in ``text``."""
        return sum(
            map(self._segment_counts.__getitem__, self._vocabulary.segments(text or ""))
        )

    def _count_segment(self, segment: str) -> int:
        vocabulary = self._vocabulary
        piece_ids = vocabulary.ids
        stays_unmerged = vocabulary.stay_apart
        is_unigram = vocabulary.is_unigram
        states = deque([(0.0, 0, "")], maxlen=vocabulary.longest)
        for matches in self._matches(segment):
            best = None
            for piece, piece_score in matches:
                path_score, count, prev_piece = states[-len(piece)]
                if (best is None or path_score + piece_score > best[0]) and (
                    is_unigram or stays_unmerged[prev_piece, piece]
                ):
                    num_ids = (
                        1
                        if piece in piece_ids
                        else len(vocabulary.unknown_ids(piece, prev_piece))
                    )
                    best = (path_score + piece_score, count + num_ids, piece)
            states.append(best)
        return states[-1][1]

    def _matches(self, segment: str) -> Iterator[list[tuple[str, float]]]:
        """Yield the (piece, score) matches ending at each character, longest first."""
        piece_ids = self._vocabulary.ids
        match_iter = self._automaton.iter(segment)
        end, match = next(match_iter, _NO_MATCH)
        for position, char in enumerate(segment):
            matches = []
            while end == position:
                matches.append(match)
                end, match = next(match_iter, _NO_MATCH)
            if char not in piece_ids:
                matches.append((char, self._vocabulary.unknown_score))
            yield matches


@lru_cache(maxsize=1)
def _get_token_counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)
