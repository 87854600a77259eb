"""Dense surrogate keys.

``monotonically_increasing_id`` depends on partitioning (two partitions give
1, 2, 8589934593, ...), so ids would change between runs. ``dense_ids``
numbers rows 1..N in the order of their natural key instead, which is
repeatable, and does it without moving all rows into one task:

1. range-partition and sort the rows by the natural key;
2. tag each row with its partition and position and checkpoint the result,
   so both uses below see the same partitioning;
3. count rows per partition (one small row per partition) and turn the
   counts into running offsets;
4. broadcast the offsets (bounded by the partition count) and add each
   row's offset to its position within the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.session import ensure_checkpoint_dir


def dense_ids(df: DataFrame, order: Sequence[str], id_col: str) -> DataFrame:
    """Prepend ``id_col`` numbering the rows 1..N by ``order`` ascending, NULLs last.

    Rows should be distinct in ``order``; ties get consecutive ids in an
    arbitrary order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*[F.col(c).asc_nulls_last() for c in order])
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_pos"),
    ).checkpoint(eager=True)
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
        .select("_part", "_first", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    )
    numbered = tagged.join(F.broadcast(offsets), "_part")
    new_id = (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("bigint")
    return numbered.select(new_id.alias(id_col), *df.columns)
