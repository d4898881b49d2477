"""NumPy scans over sorted groups."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillwatch.kernels.groups import Kernel, apply_to_groups


def scan_groups(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order_columns: Sequence[str],
    input_columns: Sequence[str],
    kernel: Kernel,
    output_fields: list[StructField],
) -> DataFrame:
    """Apply a kernel to the `input_columns` of each sorted, bounded-size group and append its output columns.

    The input must already be partitioned by `keys`, so the scan can share a shuffle and sort with
    window functions. Unlike `applyInPandas`, it passes thousands of small groups to Python in one
    Arrow batch, and all other columns stay in the JVM.
    """
    keys, output_names = list(keys), [field.name for field in output_fields]

    @F.arrow_udf(StructType(output_fields))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return apply_to_groups(
            keys, kernel, output_names, map(pa.RecordBatch.from_struct_array, batches)
        )

    # Each result depends on neighbouring rows. Marking the UDF nondeterministic stops Catalyst from
    # pushing filters below it, and unpacking it with a generator blocks limit pushdown.
    results = scan.asNondeterministic()(
        F.struct(*dict.fromkeys([*keys, *input_columns]))
    )
    scanned_df = partitioned_df.sortWithinPartitions(*keys, *order_columns).withColumn(
        "_results", results
    )
    return scanned_df.select("*", F.inline(F.array("_results"))).drop("_results")
