"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailstat.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component): for every node of the links (a, b) the smallest node it is joined to.

    Alternates two star steps until nothing changes: every node links its larger neighbours to its
    smallest one, then its smaller neighbours to the smallest of them. The number of rounds grows with the
    logarithm of the largest component. Each round is a stored table.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u <> v").distinct(),
        "component_links",
    )
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = stored(large.distinct(), "component_links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        rest = large.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(rest.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "component_links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    members = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return members.unionByName(roots)


class LocalGroups:
    """Groups of linked rows within one task; each row reports one relative instead of all links."""

    def __init__(self, ids: np.ndarray):
        self.ids = ids
        self.parent = np.arange(len(ids))

    def root(self, row: int) -> int:
        while self.parent[row] != row:
            self.parent[row] = self.parent[self.parent[row]]
            row = self.parent[row]
        return row

    def link(self, row: int, others: np.ndarray) -> None:
        roots = {self.root(row), *(self.root(other) for other in np.unique(self.parent[others]))}
        least = min(roots, key=lambda r: self.ids[r])
        for r in roots:
            self.parent[r] = least

    def least(self, rows: np.ndarray) -> np.ndarray:
        """The smallest identifier in the group of each row."""
        return self.ids[[self.root(row) for row in rows]] if len(rows) else self.ids[:0]
