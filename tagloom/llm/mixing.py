"""Mixing of sources to target weights on a low-discrepancy schedule.

Each source is shuffled and cut into blocks of about equal numbers of words; a
document belongs to the block that it starts in.  Golden-ratio points, mapped
through the cumulative targets, give each slot of the schedule a source, so
that every stretch of it holds the sources close to their shares.  The n-th
slot of a source takes its n-th block; a source that is wanted more than once
starts again, and one that has its target takes no more slots.  A document is
taken once for each slot of its block.  Only in a source's last block does the
target cut: a document there counts up to the target; as a text it is taken
whole or not at all, whichever comes nearer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.llm.words import WORD
from tagloom.session import cut_lineage

MAX_REPEATS = 3
BLOCK_WORDS = 16_384
#: Hash ranges that a source's running sums are split into.
SPREAD = 1 << 14
SLOT_GROUP = 1 << 16


def count_words(text: Column) -> Column:
    return F.coalesce(F.size(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))), F.lit(0)).cast("long")


@dataclass
class SourceShare:
    source: str | None
    size: int
    target: float
    blocks: int

    @property
    def words(self) -> int:
        """The target in whole words."""
        return min(round(self.target), MAX_REPEATS * self.size)

    @property
    def slots(self) -> int:
        """Blocks that the target reaches into, repeats included."""
        passes, rest = divmod(self.words, self.size) if self.size else (0, 0)
        return passes * self.blocks + -(-rest * self.blocks // max(1, self.size))


def source_shares(sizes: dict[str | None, int], weights: dict[str | None, float], repeats: int = MAX_REPEATS,
                  block_words: int = BLOCK_WORDS) -> list[SourceShare]:
    """Targets by weight that add up to all words, none above `repeats` times its source.

    A source at its limit stops there; the others share the rest by weight.
    """
    left, total = dict(weights), float(sum(sizes.values()))
    targets: dict[str | None, float] = {}
    while left:
        scale = (total - sum(targets.values())) / sum(left.values())
        full = [s for s, w in left.items() if scale * w > repeats * sizes[s]]
        for s in full or list(left):
            targets[s] = float(repeats * sizes[s]) if full else scale * left[s]
            del left[s]
    return [SourceShare(s, n, targets[s], max(1, round(n / block_words))) for s, n in sizes.items()]


def cycling_weights(sources: list[str | None]) -> dict[str | None, float]:
    """1, 2, 3 and again, in the order of code points, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: 1.0 + k % 3 for k, s in enumerate(ordered)}


def _schedule(spark, shares: list[SourceShare]) -> DataFrame:
    """(part, rank, slot): the slot that takes the rank-th block of the part-th source.

    Twice as many points as there are slots to fill reach every source often
    enough: n golden-ratio points leave no gap of 2 / n between them.
    """
    ends = np.cumsum([s.slots for s in shares])
    total = int(ends[-1]) if len(ends) else 0

    @F.pandas_udf("int")
    def source_at(slot: pd.Series) -> pd.Series:
        # Steps of the golden ratio, as whole numbers modulo 2**31.
        point = (slot.to_numpy() % (1 << 31) * 1_327_217_885 + (1 << 30)) % (1 << 31) / (1 << 31)
        return pd.Series(np.searchsorted(ends, point * total, "right").clip(0, len(ends) - 1))

    slots = spark.range(2 * total).select(F.col("id").alias("slot"), source_at("id").alias("part"), (F.col("id") / SLOT_GROUP).cast("long").alias("group"))
    before = (slots.groupBy("part", "group").count()
              .select("part", "group", (F.sum("count").over(Window.partitionBy("part").orderBy("group")) - F.col("count")).alias("before")))
    within = F.row_number().over(Window.partitionBy("part", "group").orderBy("slot")) - 1
    wanted = spark.createDataFrame([(k, s.slots) for k, s in enumerate(shares)], "part int, wanted long")
    ranked = slots.withColumn("within", within).join(before, ["part", "group"]).select("part", (F.col("before") + F.col("within")).alias("rank"), "slot")
    return ranked.join(F.broadcast(wanted), "part").where("rank < wanted").drop("wanted")


def mix_sources(docs: DataFrame, size: Column, weights: dict[str | None, float] | None = None,
                source_col: str = "source", id_col: str = "doc_id", block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per row of `docs`: (row, size, source_size, target, taken, uses).

    `row` is the row itself as a struct, `size` counts its words, and `uses`
    lists (slot, words) for each time that the mix takes the document.  Weights go
    by source and default to `cycling_weights`; the table of sources is small
    and passes through the driver.  Null and wordless texts have size 0 and
    are never taken; a null source is one like any other.  The shuffle goes by
    the rows' content, so a rerun gives the same mix.
    """
    spark = docs.sparkSession
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.col(f"`{source_col}`").cast("string").alias("source"), size.cast("long").alias("size"),
                        F.xxhash64(F.lit("mix"), F.col(f"`{id_col}`"), F.col(f"`{source_col}`")).alias("order"), F.col(f"`{id_col}`").alias("id"))
    sized = sized.withColumn("range", F.pmod("order", F.lit(SPREAD)))
    sums = cut_lineage(sized.groupBy("source", "range").agg(F.sum("size").alias("words")))
    sizes = {r.source: r.size for r in sums.groupBy("source").agg(F.sum("words").alias("size")).collect()}
    shares = source_shares(sizes, weights or cycling_weights(list(sizes)), block_words=block_words)
    plan = spark.createDataFrame([(k, s.source, s.size, s.target, s.words, s.blocks) for k, s in enumerate(shares)],
                                 "part int, source string, source_size long, target double, words long, blocks long")
    # Rows learn their source's plan first, so that the running sums and all joins
    # go by the same keys and the rows move once.
    known = F.broadcast(plan.withColumnsRenamed({"source": "of", "words": "wanted"}))
    before = (sums.join(known, F.col("source").eqNullSafe(F.col("of")))
              .select("part", "range", (F.sum("words").over(Window.partitionBy("part").orderBy("range")) - F.col("words")).alias("before")))
    running = F.sum("size").over(Window.partitionBy("part", "range").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, 0))
    placed = (sized.join(known, F.col("source").eqNullSafe(F.col("of"))).withColumn("upto", running).join(before, ["part", "range"])
              .withColumn("start", F.col("before") + F.col("upto") - F.col("size"))
              .withColumn("block", F.when(F.col("size") > 0, F.floor(F.col("start") * F.col("blocks") / F.col("source_size")))))
    # Stored, the slots have a known size, by which Spark chooses the join.
    slots = cut_lineage(_schedule(spark, shares).join(F.broadcast(plan.select("part", F.col("blocks").alias("n"))), "part")
                        .groupBy("part", F.pmod("rank", "n").alias("block"))
                        .agg(F.sort_array(F.collect_list(F.struct(F.floor(F.col("rank") / F.col("n")).alias("round"), "slot"))).alias("slots")))
    whole = F.floor(F.col("wanted") / F.greatest("source_size", F.lit(1)))
    rest = F.col("wanted") - whole * F.col("source_size") - F.col("start")

    def use(slot: Column) -> Column:
        words = F.when(slot["round"] < whole, F.col("size")).otherwise(F.greatest(F.lit(0), F.least("size", rest)))
        return F.struct(slot["slot"].alias("slot"), words.cast("long").alias("words"))

    uses = F.filter(F.transform("slots", use), lambda u: u["words"] > 0)
    return (placed.join(slots, ["part", "block"], "left")
            .withColumn("uses", F.coalesce(uses, F.array().cast("array<struct<slot:bigint,words:bigint>>")))
            .select("row", "size", "source_size", "target", F.aggregate("uses", F.lit(0).cast("long"), lambda n, u: n + u["words"]).alias("taken"), "uses"))


def mixed_documents(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The rows of the mix in the order of its schedule, with the columns of `docs`.

    A document is repeated as often as the mix takes it.  One that the mix
    takes in part is whole if that is at least half of its words, and left out
    otherwise.
    """
    mixed = mix_sources(docs, count_words(F.col(f"`{text_col}`")), **options).select("row", "size", F.explode("uses").alias("use"))
    ordered = mixed.where(2 * F.col("use.words") >= F.col("size")).repartitionByRange(F.col("use.slot")).sortWithinPartitions("use.slot")
    return ordered.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def source_mix(spark, sf_dir: str) -> DataFrame:
    """How many words of each document the mix takes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", count_words(F.col("text")).alias("n_words"))
    return mix_sources(docs, F.col("n_words")).select("row.doc_id", "size", "source_size", "target", "taken")
