"""Encode text to SentencePiece token ids with a streaming Viterbi search, and decode ids."""

from __future__ import annotations

from array import array
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from playmart.llm.columns import restore_columns, set_aside
from playmart.llm.pieces import SEGMENT_CACHE_SIZE, SPACE, Vocabulary
from playmart.llm.workers import BoundedCache, make_arrow_udf


def encode(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add token ``ids`` and a ``lossless`` flag indicating whether the text round-trips exactly.

    ``model_path`` points to a unigram or BPE model on the driver. Encoding is lossy if
    normalization changes the text, or if the text contains out-of-vocabulary characters or the
    SentencePiece whitespace marker.

    A null text produces nulls and an empty text produces no ids; invalid UTF-8 is treated as
    U+FFFD. Texts are encoded in full, regardless of length. Ties are broken in favor of the longer
    last piece. Rows are encoded independently, without a shuffle, and the output columns overwrite
    input columns of the same name.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())
    encode_udf = make_arrow_udf(
        docs.sparkSession,
        _encode_and_check,
        "struct<ids: array<int>, lossless: boolean>",
        prepare=lambda: _get_codec(model.value),
    )
    encoded_docs = set_aside(
        docs, encoded=encode_udf(make_valid_utf8(col(text).cast("string")))
    )
    return restore_columns(
        encoded_docs.select("*", "encoded.*"), docs, "ids", "lossless"
    )


def decode(df: DataFrame, model_path: str, ids: str = "ids") -> DataFrame:
    """Decode ``ids`` into a ``text`` column, overwriting any existing column of that name.

    A null array decodes to null. Control tokens are skipped. Null ids, ids not in the model and
    invalid UTF-8 are replaced with U+FFFD.
    """
    model = df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())
    decode_udf = make_arrow_udf(
        df.sparkSession,
        PieceCodec.decode,
        "string",
        prepare=lambda: _get_codec(model.value),
    )
    return restore_columns(set_aside(df, text=decode_udf(ids)), df, "text")


@dataclass(slots=True, eq=False)
class _Boundary:
    """The best path up to a position: its score, last piece and backpointer."""

    position: int
    score: float
    piece: str
    before: _Boundary | None


class ViterbiStream:
    """Incremental Viterbi search that emits each piece as soon as it is final.

    A path can only be extended from a boundary where an incomplete piece may start, so the number
    of active boundaries is at most the length of the longest piece. When their backpointers
    converge on a common ancestor, the path up to that ancestor is emitted and released.
    """

    def __init__(self, vocabulary: Vocabulary, prefixes: set[str]):
        self._vocabulary = vocabulary
        self._prefixes = prefixes
        self._last = _Boundary(0, 0.0, "", None)
        self._window = [("", self._last)]

    def feed(self, chars: str) -> list[str]:
        """Consume ``chars`` and return the pieces that later input cannot change."""
        self._advance(chars)
        paths = {start.position: start for _, start in self._window}
        while len(paths) > 1:
            predecessor = paths.pop(max(paths)).before
            paths[predecessor.position] = predecessor
        return self._commit(*paths.values())

    def finish(self, chars: str = "") -> list[str]:
        """Consume the final ``chars`` and return all remaining pieces."""
        self._advance(chars)
        return self._commit(self._last)

    def _advance(self, chars: str) -> None:
        vocabulary = self._vocabulary
        prefixes = self._prefixes
        scores = vocabulary.scores
        can_follow = vocabulary.stay_apart
        is_unigram = vocabulary.is_unigram
        last, window = self._last, self._window
        for char in chars:
            best, next_window = None, []
            for piece, start in window:
                piece += char
                if piece in prefixes:
                    next_window.append((piece, start))
                if piece in scores or start is last:
                    score = start.score + scores.get(piece, vocabulary.unknown_score)
                    if (best is None or score > best.score) and (
                        is_unigram or can_follow[start.piece, piece]
                    ):
                        best = _Boundary(last.position + 1, score, piece, start)
            next_window.append(("", best))
            last, window = best, next_window
        self._last, self._window = last, window

    @staticmethod
    def _commit(common_ancestor: _Boundary) -> list[str]:
        pieces, boundary = [], common_ancestor
        while boundary.before:
            pieces.append(boundary.piece)
            boundary = boundary.before
        common_ancestor.before = None
        return pieces[::-1]


class PieceCodec:
    """Encodes and decodes individual texts with a serialized SentencePiece model."""

    def __init__(self, model: bytes):
        self._vocabulary = vocabulary = Vocabulary(model)
        self._prefixes = {
            piece[:end] for piece in vocabulary.ids for end in range(1, len(piece))
        }
        self._segment_ids = BoundedCache(self._encode_segment, SEGMENT_CACHE_SIZE)

        sp = vocabulary.model
        self._adds_space = sp.normalize("a").startswith(SPACE)
        self._spellings = {
            **{i: b"" for i in range(sp.get_piece_size())},
            **{
                i: piece.replace(SPACE, " ").encode()
                for piece, i in vocabulary.ids.items()
            },
            **{i: bytes([byte]) for byte, i in vocabulary.byte_ids.items()},
            sp.unk_id(): sp.decode([sp.unk_id()]).encode(),
        }

    def stream(self) -> ViterbiStream:
        """Start a new Viterbi search over normalized text."""
        return ViterbiStream(self._vocabulary, self._prefixes)

    def encode(self, text: str) -> np.ndarray:
        """Encode ``text`` into token ids."""
        segments = self._vocabulary.segments(text)
        return np.frombuffer(
            b"".join(map(self._segment_ids.__getitem__, segments)), np.int32
        )

    def decode(self, ids: list[int | None] | None) -> str | None:
        """Decode token ``ids`` into text."""
        if ids is None:
            return None
        id_to_bytes = self._spellings.get
        replacement = "\N{REPLACEMENT CHARACTER}".encode()
        text = b"".join([id_to_bytes(i, replacement) for i in ids]).decode(
            errors="replace"
        )
        return text.removeprefix(" ") if self._adds_space else text

    def _encode_segment(self, segment: str) -> bytes:
        vocabulary = self._vocabulary
        stream = self.stream()
        pieces, offset = [], 0
        while len(segment) - offset > vocabulary.longest:
            pieces += stream.feed(segment[offset : offset + vocabulary.longest])
            offset += vocabulary.longest
        pieces += stream.finish(segment[offset:])

        ids, previous = array("i"), ""
        for piece in pieces:
            if piece in vocabulary.ids:
                ids.append(vocabulary.ids[piece])
            else:
                ids.extend(vocabulary.unknown_ids(piece, previous))
            previous = piece
        return ids.tobytes()


@lru_cache(maxsize=1)
def _get_codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _encode_and_check(codec: PieceCodec, text: str | None) -> tuple:
    if text is None:
        return None, None
    ids = codec.encode(text)
    return ids, codec.decode(ids.tolist()) == text
