"""Suffix sorting by bucket-pointer refinement, after Schürmann and Stoye, "An incomplex algorithm for fast suffix
array construction" (2007)."""

import numpy as np

from spendmatch.llm.arrays import run_start_mask


class SuffixArray:
    """The suffixes of a sequence, sorted by their first ``depth`` symbols.

    ``qgrams`` encodes the ``q`` symbols at each position, where ``q`` is at most ``depth``. ``suffixes`` lists the
    start positions in sorted order. ``pointers`` maps each position to its bucket, identified by the bucket's first
    index in ``suffixes``. Two suffixes share a bucket if and only if their first ``depth`` symbols match.
    """

    def __init__(self, qgrams: np.ndarray, q: int, depth: int):
        self._depth = depth
        self.suffixes = np.arange(len(qgrams))
        # Positions past the end rank below every bucket, so a suffix sorts before longer ones that it is a prefix of.
        self._pointers = np.full(len(qgrams) + depth, -1)
        self.pointers = self._pointers[: len(qgrams)]
        self._refine(self._split(np.arange(len(qgrams)), qgrams), q)

    def _refine(self, indices: np.ndarray, prefix_length: int) -> None:
        """Sort the buckets at ``indices``, whose suffixes share ``prefix_length`` symbols, by later bucket pointers.

        The pointers reflect all earlier refinements, so each call doubles the sorted prefix length, up to ``depth``.
        """
        if prefix_length < self._depth and len(indices):
            offset = min(prefix_length, self._depth - prefix_length)
            suffixes = self.suffixes[indices]
            keys = (
                self._pointers[suffixes] * len(self._pointers)
                + self._pointers[suffixes + offset]
            )
            self._refine(self._split(indices, keys), prefix_length + offset)

    def _split(self, indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Create one bucket per key, update the pointers, and return the indices still in non-singleton buckets."""
        order = np.argsort(keys)
        suffixes = self.suffixes[indices[order]]
        is_bucket_start = run_start_mask(keys[order])
        self.suffixes[indices] = suffixes
        self._pointers[suffixes] = np.maximum.accumulate(indices * is_bucket_start)
        return indices[~(is_bucket_start & np.append(is_bucket_start[1:], True))]
