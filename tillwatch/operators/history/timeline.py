"""Partitioning, ordering and window frames for per-key histories."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


class Visibility(NamedTuple):
    """BIGINT columns holding a row's `version` and the `oldest` and `newest` versions visible to it.

    A version can be, for example, the row's load time. Every row's visible range must include 0.
    """

    version: str
    oldest: str | None
    newest: str


@dataclass(frozen=True)
class Timeline:
    """The partition keys and sort columns that define each history.

    The first order column is the clock, which must be numeric and non-null. `CountUpTo` weights
    each row by the `weight` column.
    """

    keys: Sequence[str]
    order: Sequence[str]
    weight: str | None = None
    visibility: Visibility | None = None

    @property
    def clock(self) -> str:
        return self.order[0]

    @property
    def row_weight(self) -> Column:
        return F.col(self.weight) if self.weight else F.lit(1)

    @property
    def version_columns(self) -> list[str]:
        return [self.visibility.version] if self.visibility else []


class WindowFrames:
    """Window frames over the histories of a timeline."""

    def __init__(self, timeline: Timeline):
        self.timeline = timeline
        self.group = Window.partitionBy(*timeline.keys)

    @cached_property
    def in_order(self) -> WindowSpec:
        return self.group.orderBy(*self.timeline.order)

    @cached_property
    def past(self) -> WindowSpec:
        return self.in_order.rowsBetween(Window.unboundedPreceding, -1)

    @cached_property
    def whole(self) -> WindowSpec:
        return self.in_order.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def up_to(self, lag: int) -> WindowSpec:
        return self.group.orderBy(self.timeline.clock).rangeBetween(
            Window.unboundedPreceding, -lag
        )

    def own(self, column: str) -> Column:
        """Return the input expression for aggregating `column` over these frames."""
        return F.col(column)

    def weight(self, lag: int) -> Column:
        """Return a row's contribution to the count for the given lag."""
        return self.timeline.row_weight

    def carry(self, name: str) -> Column | None:
        """Return the named measure's carry value from outside these frames, or None for unsliced histories."""
        return None
