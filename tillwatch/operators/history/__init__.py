"""Measures over each key's ordered history that remain exact under extreme key skew.

All measures on a timeline share one shuffle and one sort. A key too large for one task is split into
slices, and each slice goes through that same shuffle with a compact digest of the preceding rows.
"""

from tillwatch.operators.history.compute import (
    Statistic,
    prepare_statistics,
    uses,
    with_measures,
    with_statistics,
)
from tillwatch.operators.history.measures import (
    CountUpTo,
    Entropy,
    Past,
    PastMean,
    PastQuantile,
    PastRank,
    PastSpread,
    PastStddev,
    Previous,
    RecentMean,
    Total,
)
from tillwatch.operators.history.timeline import Timeline, Visibility

__all__ = [
    "CountUpTo",
    "Entropy",
    "Past",
    "PastMean",
    "PastQuantile",
    "PastRank",
    "PastSpread",
    "PastStddev",
    "Previous",
    "RecentMean",
    "Statistic",
    "Timeline",
    "Total",
    "Visibility",
    "prepare_statistics",
    "uses",
    "with_measures",
    "with_statistics",
]
