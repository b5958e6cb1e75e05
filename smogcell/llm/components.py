"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcell.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns ``node`` and ``component``.

    ``links`` has two columns of one ordered type; direction, repeats, loops and
    nulls do not matter (a link with a null end is none). Nodes that have no link
    to another node are absent. The method alternates two steps (large star, small
    star): each node passes its neighbours to the smallest of them, first the
    greater neighbours, then the smaller ones. A long chain shortens by a constant
    factor in each step, and the number of links never grows. Every step ends in a
    reliable checkpoint, so a lost executor costs one step at most.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = cut_lineage(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
                        .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    state = None
    while True:
        both = links.union(links.select("component", "node")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), "m")
        links = cut_lineage(least.union(small).distinct().toDF("node", "component"))
        before, state = state, links.agg(
            F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before:
            return links


def local_components(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` items the first that it reaches by the links ``a[k]`` to ``b[k]``."""
    root = np.arange(count)
    while True:
        lower = root.copy()
        np.minimum.at(lower, a, root[b])
        np.minimum.at(lower, b, root[a])
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower
