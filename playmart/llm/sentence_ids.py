"""Encode full texts into token ids and sentence boundaries using a ``tokenizers`` file."""

from __future__ import annotations

import re
import string
from array import array

import numpy as np
from tokenizers import Tokenizer

from playmart.llm.workers import BoundedCache

_WORD_CACHE_SIZE = 700_000
_SENTENCE_END_FLAG = 2**31
_SENTENCE_TERMINATORS = (".", "!", "?", "。", "！", "？")
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = "!#$%&*,.:;?"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{re.escape(_PUNCTUATION)}]*)")
_PROBE_TEXT = " ".join(
    [
        f" {_LETTERS}\n\tIt's  1234 the",
        *(f"Word{mark}" for mark in _PUNCTUATION),
        "end ",
    ]
)


class SentenceEncoder:
    """Encoder that produces exactly the tokenizer's ids, without adding special tokens.

    If a tokenizer drops whitespace and splits letters from punctuation, a word's ids do not depend
    on its context. They are then cached per word, which is several times faster. A probe text
    detects whether this applies; otherwise each text is encoded in a single call.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spelling = {
            ord(letter): self._as_model_input(letter) for letter in _LETTERS
        }
        self._words = BoundedCache(self._encode_word, _WORD_CACHE_SIZE)
        probe = _PROBE_TEXT.encode()
        self.by_word = np.array_equal(self._by_word(probe)[0], self._whole(probe)[0])

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of ``text`` and each sentence's exclusive end offset in tokens."""
        return self._by_word(text) if self.by_word else self._whole(text)

    def _whole(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        text = data.decode(errors="replace")
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        is_sentence_end = [
            text.endswith(_SENTENCE_TERMINATORS, start, end)
            and not text[end : end + 1].strip()
            for start, end in encoding.offsets
        ]
        return np.array(encoding.ids, np.uint32), np.flatnonzero(is_sentence_end) + 1

    def _by_word(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        flagged_ids = np.frombuffer(
            b"".join(map(self._words.__getitem__, text.split())), np.uint32
        )
        return (
            flagged_ids & (_SENTENCE_END_FLAG - 1),
            (flagged_ids >= _SENTENCE_END_FLAG).nonzero()[0] + 1,
        )

    def _encode_word(self, data: bytes) -> bytes:
        """Return the word's packed token ids, with the high bit set on a sentence-ending token."""
        word = data.decode(errors="replace")
        plain_match = _PLAIN_WORD.fullmatch(word)
        if plain_match and plain_match[2]:
            return (
                self._words[plain_match[1].encode()]
                + self._words[plain_match[2].encode()]
            )
        if plain_match:
            ids = [
                token.id
                for token in self._model.tokenize(word.translate(self._spelling))
            ]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
            if ids and word.endswith(_SENTENCE_TERMINATORS):
                ids[-1] |= _SENTENCE_END_FLAG
        return array("I", ids).tobytes()

    def _as_model_input(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        parts = (
            pre_tokenizer.pre_tokenize_str(letter)
            if pre_tokenizer
            else [(letter, None)]
        )
        return "".join(part for part, _ in parts)
