"""Local alignment of word sequences using the Smith-Waterman algorithm (1981)."""

import numpy as np

MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP_PENALTY = 1


def _find_best_alignment_end(
    query: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    """Return the best score and the exclusive end offsets in ``query`` and ``passage`` where it first occurs.

    Only one row of the scoring matrix is stored. The gap penalty is linear, so a cumulative maximum resolves all
    gaps within a row in one pass.
    """
    gap_costs = GAP_PENALTY * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for query_end, word in enumerate(query, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH_SCORE, MISMATCH_SCORE),
            row[1:] - GAP_PENALTY,
        )
        row = np.maximum.accumulate(np.maximum(row, 0) + gap_costs) - gap_costs
        if row[passage_end := row.argmax()] > best[0]:
            best = (int(row[passage_end]), query_end, int(passage_end))
    return best


def align(
    query: np.ndarray, passage: np.ndarray, min_score: float = 0
) -> tuple[int, int, int] | None:
    """Return the best local alignment's score, start and end in ``passage``, or None if below ``min_score``."""
    score, query_end, passage_end = _find_best_alignment_end(query, passage)
    if score < min_score:
        return None
    _, _, length = _find_best_alignment_end(
        query[:query_end][::-1], passage[:passage_end][::-1]
    )
    return score, passage_end - length, passage_end
