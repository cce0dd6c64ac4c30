"""Merkle manifest of a dataset: one digest for all rows, and for every row the proof that it is in.

Rows are the leaves. Within each group (for example a source) they are ordered by identifier, and
every ``WIDTH`` consecutive nodes are hashed into one, level by level, until one node is left, the
subroot. The subroots, ordered by group, are hashed in the same way into the root. The proof of a
row lists, per level, the nodes beside its own: whoever holds the root can tell from a row and its
proof alone whether the row is unchanged.

Levels are worked out by window functions at fixed offsets: the first leaf under a node carries the
node's digest, so its neighbours lie ``WIDTH ** level`` and twice as many rows before or after it.
Blocks of ``WIDTH ** LEVELS`` leaves are windows of their own and leave one node each, from which
the next levels start; no window holds a whole group, however large it is.

Rows with a null group form a group that comes first. Rows that repeat an identifier are leaves of
their own, ordered by their digests; null identifiers come first. An empty table gives an empty
result. Columns of the table may have any name; only those asked for are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailstat.llm.tables import stored

WIDTH = 3
LEVELS = 6
SPAN = WIDTH**LEVELS  # leaves in a block


def row_digest(*values: Column) -> Column:
    """Lowercase hex SHA-256 of a row: each value as UTF-8 byte count, ``:`` and value; null as ``-``."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, digest, lambda node, beside: F.sha2(F.concat(beside.before, node, beside.after), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all nodes of a proof, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside.before, beside.after)), ""), 256)


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place`` (0, 1, ... within its group by ``order``) and ``total``, the rows of the group.

    Sorted ranges of similar size are numbered one by one; a table with one row per group and range
    gives each its first number.
    """
    dealt = leaves.repartitionByRange("group", *order).withColumn("range", F.spark_partition_id())
    dealt = stored(dealt, "manifest_ranges")
    group = Window.partitionBy("group")
    before = group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("group", "range").agg(F.count("*").alias("rows"))
    firsts = sizes.select(
        "group", "range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"),
        F.sum("rows").over(group).alias("total"),
    )
    inside = F.row_number().over(Window.partitionBy("group", "range").orderBy(*order))
    return (
        dealt.withColumn("place", inside - 1)
        .join(firsts, ["group", "range"])
        .withColumn("place", F.col("first") + F.col("place"))
        .drop("first", "range")
    )


def _with_proofs(nodes: DataFrame) -> DataFrame:
    """Add ``proof`` and ``top`` (the last node of the group) to stored nodes (group, place, total, digest, ...)."""
    rows = nodes.withColumn("block", F.floor(F.col("place") / SPAN)).withColumn("node", F.col("digest"))
    block = Window.partitionBy("group", "block").orderBy("place")
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for level in range(LEVELS):
        step = WIDTH**level
        slot = F.floor(F.col("place") / step) % WIDTH
        more = F.col("total") > step  # the group has several nodes on this level
        node = F.col("node")
        rows = (
            rows.withColumns({
                "before_2": F.when(slot == 2, F.lag("node", 2 * step).over(block)),
                "before_1": F.when(slot >= 1, F.lag("node", step).over(block)),
                "after_1": F.when(slot <= 1, F.lead("node", step).over(block)),
                "after_2": F.when(slot == 0, F.lead("node", 2 * step).over(block)),
            })
            .withColumn("before", F.concat_ws("", "before_2", "before_1"))
            .withColumn("after", F.concat_ws("", "after_1", "after_2"))
            .withColumn("beside", F.when(more & node.isNotNull(), F.struct("before", "after")))
            .withColumn(f"beside_{level}", F.last("beside", ignorenulls=True).over(so_far))
            .withColumn("node", F.when(slot == 0, F.when(more, F.sha2(F.concat("node", "after"), 256)).otherwise(node)))
            .drop("before_1", "before_2", "after_1", "after_2", "before", "after", "beside")
        )
    besides = [f"beside_{level}" for level in range(LEVELS)]
    rows = rows.withColumn("proof", F.filter(F.array(*besides), lambda beside: beside.isNotNull())).drop(*besides)
    if nodes.filter(F.col("total") > SPAN).isEmpty():
        return rows.withColumn("top", F.last("node", ignorenulls=True).over(so_far)).drop("node", "block")
    heads = rows.filter(F.col("place") % SPAN == 0).select(
        "group", F.col("block").alias("place"), F.ceil(F.col("total") / SPAN).alias("total"), F.col("node").alias("digest")
    )
    above = _with_proofs(stored(heads, "manifest_nodes")).select(
        "group", F.col("place").alias("block"), F.col("proof").alias("above"), "top"
    )
    return (
        rows.join(above, ["group", "block"])
        .withColumn("proof", F.concat("proof", "above"))
        .drop("above", "node", "block")
    )


def build_manifest(
    docs: DataFrame, digest: Column, group_col: str = "source", id_col: str = "doc_id", seen: Column | None = None
) -> DataFrame:
    """One row per row of ``docs``: id, leaf, subroot, root and proof.

    ``digest`` is the leaf of a row, as ``row_digest`` makes it. ``seen`` may give the digest of the
    row as another holder of the data has it; it is returned as a column to be folded with the proof.
    """
    # Strings compare bytewise in UTF-8; the prefix keeps the null group apart from an empty name.
    group = F.coalesce(F.concat(F.lit("+"), F.col(group_col).cast("string")), F.lit(""))
    other = {} if seen is None else {"seen": seen}
    columns = {"group": group, "id": F.col(id_col), "digest": digest} | other
    leaves = stored(docs.select(*(column.alias(name) for name, column in columns.items())), "manifest_leaves")
    rows = _with_proofs(stored(_numbered(leaves, ["id", "digest"]), "manifest_places"))

    subroots = rows.filter("place = 0").select(F.lit(0).alias("group"), F.col("group").alias("name"), F.col("top").alias("digest"))
    subroots = _with_proofs(stored(_numbered(stored(subroots, "manifest_subroots"), ["name"]), "manifest_groups"))
    subroots = subroots.select(F.col("name").alias("group"), F.col("proof").alias("above"), F.col("top").alias("root"))
    return rows.join(subroots, "group").select(
        "id", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root",
        F.concat("proof", "above").alias("proof"), *other,
    )


def manifest_digests(manifest: DataFrame) -> DataFrame:
    """Each row's place in the manifest, and whether the row as ``seen`` still leads to the root."""
    return manifest.withColumn("folded_root", fold(F.col("seen"), F.col("proof"))).select(
        "id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
