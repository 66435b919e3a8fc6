"""Average ranks and rank correlation over tables of any size."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellcast.operators.describe import correlation_matrix
from wellcast.operators.ordering import BLOCK, range_blocks


def average_ranks(counts: DataFrame, group_cols: Sequence[str], value: str, partitions: int | None = None) -> DataFrame:
    """Add ``mid_rank``: the average rank of ``value`` in its group, less the group's mean rank.

    ``counts`` has one row per group and value, with its number of rows in ``n``.
    All groups are ranked in one order that is cut into ranges, so neither a
    large group nor the whole table passes through one task.  Equal values share
    their average rank.  A constant group has ``mid_rank`` 0 throughout.
    """
    group_cols = list(group_cols)
    order = [*group_cols, value]
    blocks = range_blocks(counts, order, partitions)
    within = Window.partitionBy(BLOCK, *group_cols).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per range and group in it: at most ranges + groups rows.
    totals = blocks.groupBy(BLOCK, *group_cols).agg(F.sum("n").alias("_in_block"))
    group = Window.partitionBy(*group_cols)
    offsets = totals.select(
        BLOCK, *group_cols, F.sum("_in_block").over(group).alias("_all"),
        (F.sum("_in_block").over(group.orderBy(BLOCK)) - F.col("_in_block")).alias("_before"))
    upto = F.col("_before") + F.sum("n").over(within)
    ranked = blocks.join(F.broadcast(offsets), [BLOCK, *group_cols])
    return ranked.select(*counts.columns, ((2 * upto - F.col("n") - F.col("_all")) / 2).alias("mid_rank"))


def rank_correlation_matrix(panel: DataFrame, cols: Sequence[str] = ("surface", "borehole", "month", "year")) -> DataFrame:
    """Spearman's rank correlation of every ordered pair of columns: ``col_a, col_b, corr``.

    Each pair is ranked over the rows that have both values.  A pair with fewer
    than two such rows or a constant side is NULL; the diagonal is 1.0 otherwise.
    Rows are first counted by pair of values, so repeated ones are ranked once.
    """
    pairs = F.array(*(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
                      for a, b in combinations(cols, 2)))
    cells = (panel.select(F.inline(pairs)).where("x is not null and y is not null")
             .groupBy("col_a", "col_b", "x", "y").agg(F.count(F.lit(1)).alias("n")))
    sides = cells.select("col_a", "col_b", "n", F.inline(F.array(
        F.struct(F.lit("x").alias("side"), F.col("x").alias("value")), F.struct(F.lit("y").alias("side"), F.col("y").alias("value")))))
    groups = ["col_a", "col_b", "side"]
    ranks = average_ranks(sides.groupBy(*groups, "value").agg(F.sum("n").alias("n")), groups, "value")
    of_x, of_y = (ranks.where(F.col("side") == side).select("col_a", "col_b", F.col("value").alias(side), F.col("mid_rank").alias(f"rank_{side}"))
                  for side in "xy")

    def product(a: str, b: str):
        return F.sum(F.col("n") * F.col(a) * F.col(b))

    found = cells.join(of_x, ["col_a", "col_b", "x"]).join(of_y, ["col_a", "col_b", "y"]).groupBy("col_a", "col_b").agg(
        F.try_divide(product("rank_x", "rank_y"), F.sqrt(product("rank_x", "rank_x")) * F.sqrt(product("rank_y", "rank_y"))).alias("rank_corr"))
    both = found.union(found.select("col_b", "col_a", "rank_corr"))
    # The plain matrix has all pairs of names, even for an empty panel, and the diagonal.
    return correlation_matrix(panel, cols).join(both, ["col_a", "col_b"], "left").select(
        "col_a", "col_b", F.when(F.col("col_a") == F.col("col_b"), F.col("corr")).otherwise(F.col("rank_corr")).alias("corr"))
