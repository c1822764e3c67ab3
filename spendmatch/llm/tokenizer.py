"""Batch tokenization that encodes each distinct word only once."""

import os
import re
from array import array
from codecs import charmap_decode
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from spendmatch.llm.arrays import lengths_to_offsets

CACHE_BYTES = 5 * 2**20

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to code points starting at 256.
UNPRINTABLE = [
    code for code in range(256) if code == 0x20 or not chr(code).isprintable()
]
BYTE_TO_UNICODE = "".join(
    chr(256 + UNPRINTABLE.index(code) if code in UNPRINTABLE else code)
    for code in range(256)
)
# Possible second-to-last bytes in the UTF-8 encoding of a whitespace character.
UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]
# All characters with this UTF-8 lead byte are letters, except × (C3 97) and ÷ (C3 B7).
LATIN_LEAD_BYTE = 0xC3
LATIN_SIGN_BYTE = 0xB7


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a ``tokenizers`` definition file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Check for a plain byte-level BPE tokenizer, whose tokens never span a word and its trailing whitespace."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(tokenizer.model, models.BPE)
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            re.fullmatch(r"<[^\s.,]+>", token.content) and not token.rstrip
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _word_boundary_mask(data: bytes) -> np.ndarray:
    """Return a mask of the positions where the text can be split without changing its tokenization.

    A split is safe where ASCII whitespace follows a character known not to be whitespace, between a letter and a
    period or comma, and between a single newline and a letter.
    """
    codes = np.frombuffer(data + bytes(2), np.uint8)
    is_space = (codes == 0x20) | (codes - 0x09 < 5)
    is_letter = (codes | 0x20) - ord("a") < 26
    is_letter[1:] |= (codes[:-1] == LATIN_LEAD_BYTE) & (
        codes[1:] | 0x20 != LATIN_SIGN_BYTE
    )
    ends = np.flatnonzero(is_space[1:] & (codes[:-1] > 0x20)) + 1
    ends = ends[
        (codes[ends - 1] < 0x80) | ~np.isin(codes[ends - 2], UNICODE_SPACE_BYTES)
    ]
    is_boundary = np.append(
        False, is_letter[:-2] & ((codes[1:-1] == ord(".")) | (codes[1:-1] == ord(",")))
    )
    is_boundary[ends] = is_boundary[
        ends[(codes[ends] == ord("\n")) & is_letter[ends + 1]] + 1
    ] = True
    return is_boundary


class BatchEncoder:
    """Encodes texts as little-endian 32-bit token ids matching ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level_bpe(self._tokenizer)
        self._cache: dict[bytes, bytes] = {}
        self._cached_bytes = 0

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if not self._by_word:
            return [self._encode_text(text) for text in texts]
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = _word_boundary_mask(data)
        is_boundary[text_offsets] = True
        splits = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(splits) - 1,
            [None, pa.py_buffer(splits), pa.py_buffer(data)],
        )
        words = words.dictionary_encode()
        encoded_words = self._encode_words(words.dictionary.to_numpy(False).tolist())
        _, offsets, ids = (
            pa.array(encoded_words, pa.large_binary()).take(words.indices).buffers()
        )
        bounds = np.frombuffer(offsets, np.int64)[
            np.searchsorted(splits, text_offsets)
        ].tolist()
        return [ids[start:end].to_pybytes() for start, end in zip(bounds, bounds[1:])]

    def _encode_text(self, text: bytes) -> bytes:
        ids = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids
        return array("I", ids).tobytes()

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        if self._cached_bytes > CACHE_BYTES:
            self._cache, self._cached_bytes = {}, 0
        cache = self._cache
        bpe_tokenize = self._tokenizer.model.tokenize
        encoded_words = []
        for word in words:
            if (ids := cache.get(word)) is None:
                if word.removeprefix(b" ").decode("utf-8", "replace").isalpha():
                    # Letters with an optional leading space form one pre-token, so skip the costly pre-tokenizer.
                    tokens = bpe_tokenize(
                        charmap_decode(word, None, BYTE_TO_UNICODE)[0]
                    )
                    ids = array("I", [token.id for token in tokens]).tobytes()
                else:
                    ids = self._encode_text(word)
                cache[word] = ids
                self._cached_bytes += len(word)
            encoded_words.append(ids)
        return encoded_words
