"""Small idioms that recur in projections and aggregations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def bigint_literal(number: int | None) -> Column:
    """A constant of the type that counts have."""
    return F.lit(number).cast("long")


def flag(condition: Column) -> Column:
    """1 where the condition holds, 0 where it is false or unknown."""
    return condition.eqNullSafe(True).cast("long")


def sum_where(value: ColumnOrName, condition: Column | None = None) -> Column:
    """Aggregate: the sum over the rows that meet a condition, 0 when there are none."""
    return F.zeroifnull(
        F.sum(value if condition is None else F.when(condition, as_column(value)))
    )


def alias_columns(**columns: Column) -> list[Column]:
    """Columns under the names of their keywords, for `select`, `groupBy`, `agg` and `struct`."""
    return [column.alias(name) for name, column in columns.items()]


def aggregate_report_rows(
    rows: DataFrame, lines: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """A report whose lines are fixed beforehand. All are aggregated side by side, in one pass over the rows."""
    side_by_side = F.array(*(F.struct(*alias_columns(**line)) for line in lines))
    return rows.agg(side_by_side.alias("lines")).select(F.inline("lines"))


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """`where` for a condition on costly derived columns.

    Catalyst would push a plain filter below the projection, and so work those columns out twice.
    """
    return rows.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")
