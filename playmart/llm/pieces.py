"""Represent a SentencePiece model as a search lattice for encoding and token counting.

A path through the lattice is a sequence of pieces, and the best path has the highest sum of
scores. As in SentencePiece, ties are broken in favor of the path with the longest last piece.

In a unigram model any piece may follow any other. BPE scores are merge ranks, whose sum is not
meaningful, so two pieces may be adjacent only if BPE merging would reproduce that pair. This
leaves exactly one path, the model's own encoding (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). User-defined symbols are treated as ordinary pieces.
"""

from __future__ import annotations

import math
import re
from collections.abc import Collection
from itertools import pairwise

from sentencepiece import SentencePieceProcessor

from playmart.llm.workers import BoundedCache

SPACE = "▁"
SEGMENT_CACHE_SIZE = 600_000
_PAIR_CACHE_SIZE = 300_000
# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0


class Vocabulary:
    """The vocabulary of a serialized SentencePiece model.

    ``segments(text)`` splits a text at boundaries that no piece can span. Every path passes through
    those boundaries, so each segment can be tokenized independently and its result cached.
    """

    def __init__(self, model: bytes):
        self.model = sp = SentencePieceProcessor(model_proto=model)
        all_ids = range(sp.get_piece_size())
        special_checks = (sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused)
        self.ids = {
            sp.id_to_piece(i): i
            for i in all_ids
            if not any(f(i) for f in special_checks)
        }
        self.scores = {piece: sp.get_score(i) for piece, i in self.ids.items()}
        self.unknown_score = min(self.scores.values()) - _UNKNOWN_PENALTY
        self.longest = max(map(len, self.ids))
        self.byte_ids = {
            int(sp.id_to_piece(i)[1:-1], 16): i for i in all_ids if sp.is_byte(i)
        }
        self.is_unigram = _is_unigram(sp)
        self.stay_apart = BoundedCache(self._stay_apart, _PAIR_CACHE_SIZE)
        self._segment = _segment_pattern(self.ids)

    def segments(self, text: str) -> list[str]:
        """Normalize ``text`` with the model and split it at boundaries that no piece can span."""
        return self._segment.findall(self.model.normalize(text))

    def unknown_ids(self, char: str, previous: str) -> list[int]:
        """Encode an unknown character with byte fallback, or else one unknown token per run."""
        if self.byte_ids:
            return [self.byte_ids[byte] for byte in char.encode()]
        return [self.model.unk_id()] if not previous or previous in self.ids else []

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        symbols = list("".join(pair))
        while len(symbols) > 1:
            ranks = [
                self.scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            best_rank = max(ranks)
            if best_rank == -math.inf:
                break
            merge_idx = ranks.index(best_rank)
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]
        return symbols == [piece for piece in pair if piece]


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Return whether ``model`` is a unigram model.

    SentencePiece has no getter for the model type, but only unigram models support n-best encoding.
    """
    try:
        return bool(model.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False


def _segment_pattern(pieces: Collection[str]) -> re.Pattern:
    """Build a regex for leading spaces plus a run of characters linked by pieces, e.g. letters."""
    prefix = SPACE if all(SPACE not in piece.lstrip(SPACE) for piece in pieces) else ""
    char_groups: list[set[str]] = []
    for body in (piece.lstrip(prefix) for piece in pieces):
        if len(body) > 1 and not any(group.issuperset(body) for group in char_groups):
            merged = set(body).union(
                *(g for g in char_groups if not g.isdisjoint(body))
            )
            char_groups = [g for g in char_groups if g.isdisjoint(body)] + [merged]

    def escape_chars(chars: Collection[str]) -> str:
        return re.escape("".join(sorted(chars)))

    run_patterns = [
        f"[{escape_chars(group)}]+"
        for group in sorted(char_groups, key=len, reverse=True)
    ]
    alternatives = "|".join(
        [*run_patterns, f"[^{escape_chars(set(''.join(pieces)))}]+", "."]
    )
    return re.compile(
        f"{SPACE}*(?:{alternatives})" if prefix else alternatives, re.DOTALL
    )
