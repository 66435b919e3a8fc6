"""Order-dependent building blocks that stay distributed under skew.

Three patterns recur in the panel work:

* filling a missing value from the nearest earlier row of the same group
  (the lines of one return file),
* the same fill over one global order (all files as one long file),
* numbering rows in one global order (the station dictionary).

A plain window with no partition, or with a partition that may hold a third
of all rows, would put that work on one task.  These helpers cut the order
into blocks of bounded size, do the work inside each block with ordinary
windows, and carry the few values that cross block edges through a small
per-block summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellcast.storage import checkpointed

BLOCK = "_block"


def _running(partition: Sequence[str], order: Sequence[str | Column]):
    return (Window.partitionBy(*partition).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def dealt_by_block(df: DataFrame, group_cols: Sequence[str], order_col: str, block_size: int = 4096) -> DataFrame:
    """``df`` with the block of each row, shuffled once so that ``fill_down`` and any grouping within blocks need no other shuffle."""
    blocks = df.withColumn(BLOCK, F.floor(F.col(order_col) / F.lit(block_size)))
    return blocks.repartition(*group_cols, BLOCK)


def fill_down(df: DataFrame, cols: Sequence[str], group_cols: Sequence[str],
              order_col: str, block_size: int = 4096, summarise: DataFrame | None = None) -> DataFrame:
    """Replace NULLs in ``cols`` by the nearest earlier non-NULL value of the group.

    Order is ``order_col`` (an integer such as a line number) inside each
    group.  Rows are cut into blocks of ``block_size`` consecutive order
    values, so no window partition holds more than one block even if one
    group is huge.  The last value of every block is then carried into the
    following blocks of its group through a per-block summary.  Values before
    the first non-NULL of a group stay NULL.

    ``summarise`` may name a cheaper frame with the same rows up to exact
    copies (for example the input before deduplication); the per-block
    summary is then computed from it with a narrow partial aggregate instead
    of a second pass over ``df``.  Rows that ``dealt_by_block`` has dealt with
    the same ``block_size`` are filled where they are.
    """
    cols = list(cols)
    keys = list(group_cols) + [BLOCK]
    d = df if BLOCK in df.columns else df.withColumn(BLOCK, F.floor(F.col(order_col) / F.lit(block_size)))
    w = _running(keys, [order_col])
    filled = d.select(*[c for c in d.columns if c not in cols],
                      *[F.last(c, ignorenulls=True).over(w).alias(c) for c in cols])

    # Last non-NULL value of each block, then carried into the later blocks of
    # its group.  Only blocks after the first can need a carry; for ordinary
    # groups (one block) the carry is empty and the join drops out at run time.
    source = d if summarise is None else summarise.withColumn(
        BLOCK, F.floor(F.col(order_col) / F.lit(block_size)))
    tails = source.groupBy(*keys).agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order_col))).alias(c)
                                        for c in cols])
    earlier = (Window.partitionBy(*group_cols).orderBy(BLOCK)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = (tails.select(*keys, *[F.last(c, ignorenulls=True).over(earlier).alias(f"_carry_{c}")
                                   for c in cols])
             .where(F.col(BLOCK) > 0))
    out = filled.join(carry, keys, "left")
    return out.select(*[c for c in df.columns if c not in cols],
                      *[F.coalesce(F.col(c), F.col(f"_carry_{c}")).alias(c) for c in cols]
                      ).select(*[c for c in df.columns if c != BLOCK])


def range_blocks(df: DataFrame, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Cut ``df`` into contiguous, balanced ranges of ``order`` and tag each row with its range.

    Range boundaries come from sampling, so a hot key is split across several
    ranges.  The tagged rows are checkpointed to shared storage so the tag
    stays fixed if a task is retried or the plan is evaluated twice.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.repartitionByRange(n, *order).withColumn(BLOCK, F.spark_partition_id())
    return checkpointed(tagged)


def global_row_index(df: DataFrame, order: Sequence[str], name: str = "row_index",
                     partitions: int | None = None) -> DataFrame:
    """Zero-based position of every row in the total order ``order``.

    Ties must not exist (``order`` should be a key).  Rows are range-cut into
    balanced blocks; each block is numbered by a window over that block only,
    and block offsets come from a summary with one row per block.
    """
    tagged = range_blocks(df, order, partitions)
    local = tagged.withColumn("_local", F.row_number().over(Window.partitionBy(BLOCK).orderBy(*order)) - 1)
    counts = tagged.groupBy(BLOCK).agg(F.count(F.lit(1)).alias("_n"))
    # One row per block: bounded by the number of blocks, so it is broadcast.
    offsets = counts.select(BLOCK, F.coalesce(
        F.sum("_n").over(Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), BLOCK)
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop(BLOCK, "_offset", "_local"))


def fill_down_global(df: DataFrame, cols: Sequence[str], order: Sequence[str],
                     partitions: int | None = None) -> DataFrame:
    """Replace NULLs in ``cols`` by the nearest earlier non-NULL value in one global order.

    The order is cut into balanced ranges; each range fills itself with a
    running window, then takes the carry-in from the last non-NULL values of
    all earlier ranges (a summary with one row per range).
    """
    cols = list(cols)
    tagged = range_blocks(df, order, partitions)
    w = _running([BLOCK], list(order))
    filled = tagged.select(*[c for c in tagged.columns if c not in cols],
                           *[F.last(c, ignorenulls=True).over(w).alias(c) for c in cols])
    order_struct = F.struct(*order)
    tails = tagged.groupBy(BLOCK).agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), order_struct)).alias(c)
                                        for c in cols])
    earlier = Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(BLOCK, *[F.last(c, ignorenulls=True).over(earlier).alias(f"_carry_{c}")
                                  for c in cols])
    out = filled.join(F.broadcast(carry), BLOCK, "left")
    return out.select(*[c for c in df.columns if c not in cols],
                      *[F.coalesce(F.col(c), F.col(f"_carry_{c}")).alias(c) for c in cols]
                      ).select(*df.columns)
