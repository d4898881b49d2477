"""Numeric functions that are not built into Spark."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillwatch.functions.columns import ColumnOrName, as_column
from tillwatch.kernels.poisson import upper_tail


def poisson_tail(count: ColumnOrName, mean: ColumnOrName) -> Column:
    """Return P(X >= count) for a Poisson variable. Requires `count` >= 1 and `mean` > 0."""

    @F.arrow_udf(DoubleType())
    def tail(counts: pa.Array, means: pa.Array) -> pa.Array:
        return pa.array(upper_tail(counts.to_numpy(), means.to_numpy()))

    return tail(count, mean)


def first_digit(amount: ColumnOrName) -> Column:
    """Return the first significant digit of a positive number's shortest decimal form, otherwise 0."""
    amount = as_column(amount)
    # Before Java 19, some large numbers with one significant digit print like 1.9999999999999998E23.
    scientific_str = F.format_string("%.0e", amount)
    amount_str = F.when(
        (amount > 1e15) & (scientific_str.cast("double") == amount), scientific_str
    ).otherwise(amount.cast("string"))
    return F.when(
        amount > 0, F.substring(F.ltrim(amount_str, F.lit("0.")), 1, 1).cast("long")
    ).otherwise(0)
