"""Adaptive variant of the ``ppm`` coder: each text starts with an empty trie that is updated after every symbol.

The trie is not built incrementally. A node's count at any position equals its number of earlier occurrences,
so scoring is vectorized over all symbols in a batch, one context length at a time.
"""

import numpy as np

from spendmatch.llm.arrays import owners, run_start_mask
from spendmatch.llm.ppm import SYMBOL_BITS, ALPHABET_SIZE, byte_ngram_extractor


class _TrieLevel:
    """One trie level for a batch of texts. ``bases`` holds each position's node id times the number of positions."""

    def __init__(self, text: np.ndarray, keys: np.ndarray):
        positions = np.lexsort([keys, text])
        self.bases = np.empty(len(keys), np.int64)
        self.bases[positions] = np.cumsum(
            run_start_mask(keys[positions]) | run_start_mask(text)
        ) * len(keys)
        self._visits = self.bases[positions] + positions

    def counts(self, positions: np.ndarray, cutoffs: np.ndarray) -> np.ndarray:
        """Count the visits to each position's node before the corresponding position in ``cutoffs``."""
        return self._visits.searchsorted(
            self.bases[positions] + cutoffs
        ) - self._visits.searchsorted(self.bases[positions])


def adaptive_log_probabilities(texts: list[bytes], order: int) -> np.ndarray:
    """Compute each text's log10 probability, predicting every symbol only from earlier symbols in the same text."""
    ngrams, offsets = byte_ngram_extractor(order).extract(texts)
    ngrams = ngrams.to_numpy()
    text_ids = owners(offsets)
    log_probs = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    # For each pending position, ``exclusions[starts : starts + num_distinct]`` holds one position per excluded symbol.
    exclusions = starts = num_distinct = np.zeros(len(ngrams), np.int64)
    for context_length in range(order, -1, -1):
        keys = ngrams & ((1 << SYMBOL_BITS * (context_length + 1)) - 1)
        symbols = _TrieLevel(text_ids, keys)
        contexts = _TrieLevel(text_ids, keys >> SYMBOL_BITS)
        symbol_counts = symbols.counts(pending, pending)
        context_counts = contexts.counts(pending, pending)
        active = np.arange(len(pending))
        for i in range(num_distinct.max()):
            active = active[num_distinct[active] > i]
            context_counts[active] -= symbols.counts(
                exclusions[starts[active] + i], pending[active]
            )

        is_escape = symbol_counts == 0
        bases = contexts.bases[pending]
        first_occurrences = np.sort((bases + pending)[is_escape])
        starts = first_occurrences.searchsorted(bases)
        num_distinct = first_occurrences.searchsorted(bases + pending) - starts
        log_probs[pending] += np.log10(
            np.where(is_escape, num_distinct, symbol_counts).clip(min=1)
            / (context_counts + num_distinct).clip(min=1)
        )
        exclusions = first_occurrences % len(ngrams)
        pending = pending[is_escape]
        starts = starts[is_escape]
        num_distinct = num_distinct[is_escape]
    log_probs[pending] -= np.log10(ALPHABET_SIZE - num_distinct)
    return np.add.reduceat(log_probs, offsets[:-1])
