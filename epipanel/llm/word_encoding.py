"""Encode Arrow text columns with the ``tokenizers`` library, as full texts or word by word."""

from __future__ import annotations

import os
from array import array
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from epipanel.llm import arrays
from epipanel.llm.pieces import PieceCache
from epipanel.llm.texts import is_space

_ENCODE_BATCH_SIZE = 256
_WORD_CACHE_SIZE = 690_000


class TextEncoder:
    """A tokenizer loaded from the bytes of a tokenizer file. No special tokens are added."""

    def __init__(self, content: bytes) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = self._tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._memo = PieceCache(self._encode_pieces, capacity=_WORD_CACHE_SIZE)

        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [idx for token, idx in vocabulary.items() if token.endswith(suffix)]
            ] = True
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._ignores_case_and_spacing = (
            tokenizer.normalizer is not None
            and tokenizer.normalizer.normalize_str("Ab\nCd") == "ab cd"
            and not any(
                token[0].isalpha() or token.split() != [token] for token in added_tokens
            )
        )

    def whole(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, treating null as empty."""
        raw_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        ids = self._ids([text.decode(errors="replace") for text in raw_texts])
        return pa.array(ids, pa.list_(pa.int32()))

    def by_word(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, using a per-word cache.

        Equivalent to ``whole`` if tokenization never crosses ``pieces.find_safe_split_points``.
        """
        if self._ignores_case_and_spacing:
            texts = _normalise_texts(texts)
        return self._memo.encode(texts)

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Encode pieces, concatenating alphabetic words to halve the cost if tokens mark word ends."""
        texts = [piece.decode(errors="replace") for piece in pieces]
        encoded = {}
        alpha_words = [text for text in texts if text[0] == " " and text[1:].isalpha()]
        for words in batched(
            alpha_words if self._ends_word.any() else [], _ENCODE_BATCH_SIZE
        ):
            ids = np.array(self._ids(["".join(words)])[0], np.int32)
            ends = (np.flatnonzero(self._ends_word[ids]) + 1) * ids.itemsize
            if len(ends) == len(words):
                packed = ids.tobytes()
                encoded.update(
                    zip(
                        words,
                        (
                            packed[start:end]
                            for start, end in pairwise([0, *ends.tolist()])
                        ),
                    )
                )
        remaining = [text for text in texts if text not in encoded]
        encoded.update(
            zip(remaining, (array("i", ids).tobytes() for ids in self._ids(remaining)))
        )
        return [encoded[text] for text in texts]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for batch in batched(texts, _ENCODE_BATCH_SIZE)
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]


def _normalise_texts(texts: pa.Array) -> pa.BinaryArray:
    """Replace newlines with spaces and lowercase word-initial letters to reduce distinct words.

    A letter is only lowercased if an ASCII character follows it, since it might compose differently
    with a combining accent.
    """
    original, offsets = arrays.unpack_binary_array(texts)
    data = np.where(original == ord("\n"), np.uint8(ord(" ")), original)
    is_upper = data[1:-1] - np.uint8(ord("A")) < 26
    data[1:-1][is_upper & is_space(data[:-2]) & (data[2:] < 0x80)] += ord("a") - ord(
        "A"
    )
    return arrays.build_binary_array(data, offsets)
