"""Discover the keys and dependencies that hold in a table.

All searches first *prune* candidates on a small sample. This eliminates most of them, because a
violation in the sample is also a violation in the full table. The remaining candidates are then
validated against every row, so sampling affects only the cost, never the result.
"""

# A smaller fraction would leave typical groups with too few rows to expose a violation.
MIN_SCREENING_FRACTION = 0.02


def screening_fraction(n_rows: int, target_rows: int) -> float:
    """Return the sampling fraction for the initial candidate pruning pass."""
    return min(1.0, max(MIN_SCREENING_FRACTION, target_rows / max(n_rows, 1)))
