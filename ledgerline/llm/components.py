"""Connected components of a large graph by alternating star contractions.

Each round rewires every node to the smallest node it can see, first towards its
larger neighbours and then towards its smaller ones, until every component is
one star around its smallest node. The number of rounds grows with the
logarithm of the graph's size. Nothing is collected to the driver, and every round
is written to the shared checkpoint folder.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import attach_groups, stored


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 and links ``a[i]``-``b[i]``: the smallest node each one reaches."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if np.array_equal(before, root):
            break
    return root


def _least_neighbour(links: DataFrame, name: str) -> DataFrame:
    """``links`` (``u``, ``v``) with ``m``, the least node among ``u`` and its neighbours."""
    least = links.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("degree"))
    return attach_groups(links, stored(least.withColumn("m", F.least("u", "m")), name), "u", "degree")


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node in ``links`` (two columns of longs): the least node of its component.

    Self-links and repeated links are allowed; null ends are ignored. No links
    give no rows.
    """
    a, b = links.columns
    links = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    links, state = stored(links, "links"), None
    while True:
        count = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if count == state or not count[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        state = count
        both = stored(links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v"))), "links")
        links = stored(_least_neighbour(both, "least").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .distinct(), "links")
        near = _least_neighbour(links, "least")
        links = stored(near.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                                     F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("link"))
                       .select("link.*").where("u != v").distinct(), "links")
