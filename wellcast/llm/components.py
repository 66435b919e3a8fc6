"""Connected components of a graph kept in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wellcast.storage import write_table


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component_id`` for the nodes of ``links`` (``a, b``); the id is the smallest node of the component.

    In each round every node moves to its smallest neighbour and on from there
    as far as others moved, and the links between the places they end at are the
    next round's graph.  Each round at least halves the nodes that still have
    links, and its tables are written to shared storage, so a lost executor costs
    one round at most.
    """
    links = write_table(links.where("a <> b").select(F.col("a").cast("long"), F.col("b").cast("long")), "links")
    both = links.union(links.select("b", "a"))
    labels = both.select(F.col("a").alias("node"), F.col("a").alias("component_id")).distinct()
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        moves = followed(write_table(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to")), "moves"))
        labels = write_table(
            labels.join(moves, labels["component_id"] == moves["a"], "left")
            .select("node", F.coalesce("to", "component_id").alias("component_id")), "labels")
        to_b = moves.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        links = write_table(
            links.join(moves, "a").join(to_b, "b").where("to <> to_b")
            .select(F.least("to", "to_b").alias("a"), F.greatest("to", "to_b").alias("b")).distinct(), "links")
    return labels


def followed(moves: DataFrame) -> DataFrame:
    """Moves ``a, to`` to smaller nodes, each followed to its end; every pass doubles how far they reach."""
    while True:
        onward = moves.select(F.col("a").alias("to"), F.col("to").alias("end"))
        passed = write_table(moves.join(onward, "to").select("a", F.col("end").alias("to"), (F.col("end") != F.col("to")).alias("moved")), "moves")
        moves = passed.select("a", "to")
        if passed.where("moved").isEmpty():
            return moves
