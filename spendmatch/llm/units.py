"""Represent a batch of texts as one flat sequence of bytes or words for vectorized processing."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from spendmatch.llm.arrays import lengths_to_offsets

# Fibonacci hashing constant: the odd integer nearest to 2**64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Words up to this many bytes use vectorized hashing, eight bytes at a time. Longer words are hashed individually.
SHORT_WORD_BYTES = 32

ASCII_NON_ALNUM = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters + string.digits
)
ASCII_NON_ALNUM_TO_SPACE = bytes.maketrans(ASCII_NON_ALNUM, b" " * len(ASCII_NON_ALNUM))
UNICODE_NON_ALNUM_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(HASH_MULTIPLIER)
    values ^= values >> np.uint64(32)
    values *= np.uint64(HASH_MULTIPLIER)
    return values


def range_hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range. ``data`` must extend at least eight bytes past the last range."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = _mix_bits(
        _mix_bits(lengths.astype(np.uint64))
        ^ (blocks[starts] & LOW_BYTE_MASKS[lengths.clip(max=8)])
    )
    for offset in range(8, SHORT_WORD_BYTES, 8):
        remaining = np.flatnonzero(lengths > offset)
        block = (
            blocks[starts[remaining] + offset]
            & LOW_BYTE_MASKS[(lengths[remaining] - offset).clip(max=8)]
        )
        hashes[remaining] = _mix_bits(hashes[remaining] ^ block)
    for idx in np.flatnonzero(lengths > SHORT_WORD_BYTES):
        hashes[idx] = xxhash.xxh3_64_intdigest(
            data[starts[idx] : starts[idx] + lengths[idx]]
        )
    return hashes


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a polynomial hash of each window of ``width`` consecutive hashes, built by repeated doubling."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * np.uint64(pow(HASH_MULTIPLIER, step, 2**64))
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return hashes


class Bytes:
    """A batch of texts as concatenated bytes. ``offsets`` holds the index of each text's first byte."""

    def __init__(self, texts: list[bytes]):
        self.data = b"".join(texts)
        self.offsets = lengths_to_offsets([len(text) for text in texts])

    def hashes(self) -> np.ndarray:
        return _mix_bits(np.frombuffer(self.data, np.uint8) + np.uint64(1))

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        return [
            self.data[start:stop]
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]


class Words:
    """A batch of texts tokenized on ASCII whitespace. ``offsets`` holds the index of each text's first word."""

    def __init__(self, texts: list[bytes]):
        self.data = b" ".join([b"", *texts, b" " * 8])
        codes = np.frombuffer(self.data, np.uint8)
        self._in_word = (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
        boundaries = np.flatnonzero(self._in_word[1:] != self._in_word[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Tokenize texts into lowercase runs of Unicode letters and digits. Invalid UTF-8 bytes act as separators."""
        try:
            strings = texts.cast(pa.large_string())
        except pa.ArrowInvalid:
            strings = pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.large_string(),
            )
        strings = pc.replace_substring_regex(
            pc.utf8_lower(strings), UNICODE_NON_ALNUM_PATTERN, " "
        )
        return cls(
            [
                text.translate(ASCII_NON_ALNUM_TO_SPACE)
                for text in strings.cast(pa.large_binary()).to_pylist()
            ]
        )

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``stem_bytes`` bytes. The high bits are the best mixed."""
        lengths = (self.ends - self.starts).clip(max=stem_bytes or len(self.data))
        return range_hashes(self.data, self.starts, lengths)

    def to_arrow(self) -> pa.BinaryArray:
        word_bytes = np.frombuffer(self.data, np.uint8)[self._in_word]
        offsets = lengths_to_offsets(self.ends - self.starts).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
        return pa.Array.from_buffers(pa.binary(), len(self.starts), buffers)

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Return the words in each ``[start, stop)`` range, joined by single spaces."""
        byte_ranges = zip(self.starts[starts].tolist(), self.ends[stops - 1].tolist())
        return [b" ".join(self.data[start:end].split()) for start, end in byte_ranges]


Units = Bytes | Words
