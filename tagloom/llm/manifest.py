"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are leaves.  The leaves of each group form a tree whose top is the
group's subroot; the subroots, in order of their groups, form the tree of the
root.  A proof lists, level by level, the digests beside a row's path to the
root, so one row can be checked without reading any other.

A level is computed with lag and lead columns of fixed offset: the nodes of a
level stand in the rows of their first leaves, a fixed number of rows apart.
Windows cover blocks of a few hundred neighbouring rows, so a group of any size
spreads over all tasks.  The tops of the blocks are the leaves of the next
round, of which three cover 16 million rows and four cover 4 billion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.session import cut_lineage

#: A block has as many whole levels as fit into this number of rows.
BLOCK_ROWS = 256


def digest(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """One digest for several values: `-` for null, else the value's byte count, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to; another than the stored one if the row has changed."""
    return F.aggregate(proof, leaf, lambda have, beside: digest(F.concat(beside["before"], have, beside["after"])))


def proof_digest(proof: Column) -> Column:
    """One digest for all digests of a proof, in order."""
    return digest(F.array_join(F.transform(proof, lambda beside: F.concat(beside["before"], beside["after"])), ""))


def _number(leaves: DataFrame) -> DataFrame:
    """Add `at`, a leaf's place in its group from 0, and `size`, the group's leaves.

    Leaves are sorted over all partitions; only a row per partition and group
    is needed to turn places in partitions into places in groups.
    """
    keys = ["part", "key", "leaf", "spread"]
    rows = cut_lineage(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("spread")
                       .withColumn("row", F.monotonically_increasing_id()))
    piece = F.shiftright("row", 33).alias("piece")
    whole = Window.partitionBy("part")
    pieces = (rows.groupBy("part", piece).agg(F.min("row").alias("first"), F.count("*").alias("rows")).select(
        F.col("part").alias("of"), F.col("piece").alias("in"), F.sum("rows").over(whole).alias("size"),
        (F.sum("rows").over(whole.orderBy("piece")) - F.col("rows") - F.col("first")).alias("shift")))
    return (rows.join(pieces, F.col("part").eqNullSafe(F.col("of")) & (piece == F.col("in")))
            .withColumn("at", F.col("row") + F.col("shift")).drop("of", "in", "shift", "row", "key"))


def _climb(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Build `levels` levels over nodes (part, at, size, leaf, ...).

    Adds `block`; `top`, the block's digest, in its first row; and `proof`, the
    digests beside the row's path to the block's top.  Levels on which a group
    has one node only are left out.
    """
    rows = Window.partitionBy("part", "block").orderBy("at")
    so_far = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nodes = nodes.withColumns({"block": F.floor(F.col("at") / fanout ** levels), "top": F.col("leaf")})
    for level in range(levels):
        step = fanout ** level
        slot, runs = F.floor(F.col("at") / step) % fanout, F.col("size") > step
        beside = {f"lag{o}": F.lag("top", o * step).over(rows) for o in range(1, fanout)} | {
            f"lead{o}": F.lead("top", o * step).over(rows) for o in range(1, fanout)}
        nodes = nodes.withColumns(beside)
        before = F.concat(*[F.when(slot >= o, F.col(f"lag{o}")).otherwise("") for o in range(fanout - 1, 0, -1)])
        after = F.concat(*[F.when(slot + o < fanout, F.coalesce(f"lead{o}", F.lit(""))).otherwise("") for o in range(1, fanout)])
        nodes = nodes.withColumn(f"beside{level}", F.when(runs & (F.col("at") % step == 0), F.struct(before.alias("before"), after.alias("after"))))
        parent = F.when(runs, digest(F.concat("top", f"beside{level}.after"))).otherwise(F.col("top"))
        nodes = nodes.withColumn("top", F.when(F.col("at") % (step * fanout) == 0, parent)).drop(*beside)
    path = [f"beside{level}" for level in range(levels)]
    nodes = nodes.withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in path[1:]})
    return nodes.withColumn("proof", F.filter(F.array(*path), lambda x: x.isNotNull())).drop(*path)


def _prove(leaves: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The rounds of blocks over `leaves`, first to last, and (part, subroot)."""
    levels = max(k for k in range(1, 9) if fanout ** k <= max(BLOCK_ROWS, fanout))
    nodes, rounds = _number(leaves), []
    while True:
        climbed = cut_lineage(_climb(nodes, fanout, levels))
        rounds.append(climbed)
        tops = climbed.where("top IS NOT NULL").select("part", F.col("block").alias("at"), F.ceil(F.col("size") / fanout ** levels).alias("size"), F.col("top").alias("leaf"))
        if tops.where("size > 1").isEmpty():
            return rounds, tops.select("part", F.col("leaf").alias("subroot"))
        nodes = tops


def _descend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Carry (part, subroot, root, beyond) down to the first round's rows, adding each round's proofs."""
    above = above.withColumn("up", F.lit(0).cast("long"))
    for climbed in reversed(rounds):
        top = above.select(F.col("part").alias("of"), "up", "subroot", "root", "beyond")
        above = (climbed.join(top, F.col("part").eqNullSafe(F.col("of")) & (F.col("block") == F.col("up")))
                 .withColumns({"beyond": F.concat("proof", "beyond"), "up": F.col("at")}))
    return above


def merkle_manifest(rows: DataFrame, leaf_col: str, group_col: str, order_col: str, fanout: int = 2) -> DataFrame:
    """Per row of `rows`: (item, subroot, root, proof).

    `item` holds the row's own columns, whatever their names.  `leaf_col` is
    the row's digest (see `row_digest`).  In each group leaves ascend by
    `order_col`, nulls first and equal values by digest; the null group comes
    first.  Every `fanout` consecutive nodes get a parent, the last run also
    when it is shorter, until one is left.  `proof` is an array of (before,
    after), the digests on either side of the path.  Equal rows are leaves of
    their own.  An empty table has no root and gives no rows.
    """
    leaves = cut_lineage(rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("item"), F.col(f"`{group_col}`").alias("part"),
        F.col(f"`{order_col}`").alias("key"), F.col(f"`{leaf_col}`").alias("leaf"), F.monotonically_increasing_id().alias("spread")))
    rounds, subroots = _prove(leaves, fanout)
    upper = subroots.select(F.lit(0).alias("part"), F.col("part").alias("key"), F.col("subroot").alias("leaf"),
                            F.col("part").alias("item"), F.lit(0).alias("spread"))
    upper_rounds, root = _prove(cut_lineage(upper), fanout)
    start = root.select("part", F.lit("").alias("subroot"), F.col("subroot").alias("root"),
                        F.expr("CAST(array() AS array<struct<before:string,after:string>>)").alias("beyond"))
    above = cut_lineage(_descend(upper_rounds, start).select(F.col("item").alias("part"), F.col("leaf").alias("subroot"), "root", "beyond"))
    return _descend(rounds, above).select("item", "subroot", "root", F.col("beyond").alias("proof"))
