"""Connected components of a large undirected graph.

The alternating Large-Star / Small-Star rounds of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014), written as DataFrame aggregations
and joins. The graph is kept as undirected edges (hi, lo) with hi > lo. Each round
is checkpointed to cut lineage. A component is finished when it is a star centred on
its minimum: every node has one smaller neighbour, and the centre has none. Finished
components leave the graph, so a round only moves the links of the others. The number
of rounds grows with the logarithm of the longest path.

A hub with very many neighbours only ever appears as a grouping key of combinable
aggregations or as a join key against a table that is unique on that key, which
adaptive execution splits when skewed; its neighbourhood is never collected into one
row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.config import ensure_checkpoint_dir, write_once


def _smallest_lower_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("hi").agg(F.min("lo").alias("m"))


def large_star(edges: DataFrame) -> DataFrame:
    """Link every node to the smallest node of each smaller neighbour's neighbourhood.

    Repeated links stay in place; a small-star step removes them.
    """
    mins = _smallest_lower_neighbour(edges).select(F.col("hi").alias("lo"), F.col("m").alias("mb"))
    return edges.join(mins, "lo", "left").select("hi", F.coalesce("mb", "lo").alias("lo"))


def small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them.

    The link from a node to its smallest neighbour stays; every other smaller
    neighbour is linked to that smallest one instead.
    """
    joined = edges.join(_smallest_lower_neighbour(edges), "hi")
    moved = F.when(F.col("lo") == F.col("m"), F.col("hi")).otherwise(F.col("lo"))
    return joined.select(moved.alias("hi"), F.col("m").alias("lo")).distinct()


def star_violations(edges: DataFrame) -> DataFrame:
    """Nodes that break the star-forest shape: a second smaller neighbour, or a centre with one."""
    split = edges.groupBy("hi").agg(F.count("lo").alias("n")).where("n > 1").select("hi")
    centres = edges.select(F.col("lo").alias("hi"))
    return split.unionByName(centres.join(edges.select("hi"), "hi", "left_semi"))


def unfinished_centres(edges: DataFrame, violations: DataFrame) -> DataFrame:
    """(lo): the centres of all stars that a node of ``violations`` (hi) belongs to.

    All other stars share no node with any other star.
    """
    inner = edges.join(violations, "hi", "left_semi").select("lo")
    return inner.unionByName(violations.select(F.col("hi").alias("lo"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with a smaller neighbour in its component.

    ``edges`` has columns hi and lo with hi > lo. A component is named by its smallest
    node, which has no row of its own.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    finished = []
    # A round leaves a star forest unchanged, so the first one needs no check.
    current = small_star(large_star(edges)).checkpoint()
    # The few nodes that break the shape are written as a table, whose size Spark knows: they
    # are broadcast to the links, which then stay where they are.
    while not (violations := write_once(star_violations(current).distinct(), "component-violations")).isEmpty():
        centres = write_once(unfinished_centres(current, violations), "component-centres")
        finished.append(current.join(centres, "lo", "left_anti").select("hi", "lo"))
        current = small_star(large_star(current.join(centres, "lo", "left_semi").select("hi", "lo"))).checkpoint()
    return reduce(DataFrame.unionByName, finished, current).select(F.col("hi").alias("node"), F.col("lo").alias("component"))
