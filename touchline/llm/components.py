"""Connected components of a link table, computed entirely by joins and grouped minima.

Alternating star contraction: every node first hands its larger neighbours to
its smallest one, then its smaller neighbours.  Each round costs a few shuffles
of (node, node) rows, chains shrink geometrically, and nothing is gathered on
the driver or in one task.  Lineage is cut in the session's checkpoint folder.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.tables import saved
from touchline.storage import shared_root


def _hand_over(pairs: DataFrame) -> DataFrame:
    """For rows (node, other): each node's others, linked to the smallest of the node and them."""
    lowest = (pairs.groupBy("node").agg(F.min("other").alias("lowest"))
              .select("node", F.least("node", "lowest").alias("lowest")).checkpoint())
    return pairs.join(lowest, "node")


def _links(df: DataFrame, high: str, low: str) -> DataFrame:
    return df.select(F.col(high).alias("node"), F.col(low).alias("other")).where("node != other").distinct()


def forest(linked: np.ndarray, joined: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Component numbers of the rows and columns of a link matrix whose rows all have links.

    ``joined`` holds the columns' numbers from matrices before this one, whose links count too.
    """
    none = linked.shape[1]
    columns = np.arange(none) if joined is None else joined
    while True:
        rows = np.where(linked, columns[None], none).min(1)
        lower = np.arange(none)
        np.minimum.at(lower, columns, np.where(linked, rows[:, None], none).min(0))
        lower = lower[columns]
        if (lower == columns).all():
            return rows, columns
        columns = lower


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Rows (node, root) for every node in a link; root is the smallest node reachable.

    Links with a null end or from a node to itself count for nothing; repeated
    links count once.
    """
    shared_root(links.sparkSession)
    pairs = _links(links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
                   .where(F.col(left).isNotNull() & F.col(right).isNotNull()), "high", "low").checkpoint()
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _links(_hand_over(both).where("other > node"), "other", "lowest").checkpoint()
        small = _hand_over(large)
        pairs = _links(small.select("other", "lowest").union(small.select("node", "lowest")),
                       "other", "lowest").checkpoint()
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = pairs.select("other").distinct()
    return pairs.select("node", F.col("other").alias("root")).unionByName(
        roots.select(F.col("other").alias("node"), F.col("other").alias("root")))


def smallest_ids(members: DataFrame, links: DataFrame, left: str, right: str) -> DataFrame:
    """Rows (node, component_id): the smallest id among the members of all nodes reachable.

    ``members`` holds rows (id, node); several ids may share a node, and rows
    without a node are left out.
    """
    groups = connected_components(links, left, right)
    nodes = members.where("node is not null").groupBy("node").agg(F.min("id").alias("first_id"))
    placed = saved(nodes.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")), "placed-nodes")
    lowest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return saved(placed.join(lowest, "root").select("node", "component_id"), "named-components")
