"""Smith-Waterman local alignment of two sequences of words."""

from __future__ import annotations

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs its alignment's start index into this many low bits, and its score above them.
_START_BITS = 32


def find_best_alignment(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end offsets in the passage.

    Only one row of the scoring matrix is kept in memory. The gap penalty is linear, so runs of
    skipped passage words reduce to a cumulative maximum and each row update is vectorized.
    """
    match, mismatch, gap = (weight << _START_BITS for weight in (MATCH, MISMATCH, GAP))
    zero_score_row = np.arange(len(passage) + 1)
    gap_offsets = -gap * zero_score_row
    row, best = zero_score_row, (0, 0, 0)
    for word in query:
        diagonal = row[:-1] + np.where(passage == word, match, mismatch)
        row = np.maximum(row + gap, zero_score_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row + gap_offsets) - gap_offsets
        end = int(row.argmax())
        score, start = divmod(int(row[end]), 1 << _START_BITS)
        if score > best[0]:
            best = (score, start, end)
    return best
