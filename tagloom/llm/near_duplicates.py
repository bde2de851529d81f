"""Near-duplicate documents by shingles of words.

Two texts are linked when the Jaccard similarity of their sets of five-word
shingles is 0.8 or more; a class is what links connect, and equal texts always
share one.  A text of one to four words is a single shingle.

DartMinHash signatures find the candidates: texts that agree in all
coordinates of a band.  With 48 bands of 7, a pair at similarity 0.8 is missed
about once in 80,000.  The texts of a band are compared with one of them
first, the one that meets most texts over all bands, which joins groups of
copies at a cost in proportion to their size.  Texts of a band whose classes
still differ are then paired by the rarest shingles they share, which similar
texts cannot lack.  Each comparison is exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.components import connected_components
from tagloom.llm.dartminhash import band_keys, signatures
from tagloom.llm.texts import store_distinct_texts, text_key
from tagloom.llm.words import mix, sequences, slices, split_words
from tagloom.session import cut_lineage

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 48
BAND_ROWS = 7


def shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(shingle hashes, the row of each), repeats included, in order of rows."""
    words = split_words(texts)
    hashes, rows, count = words.hashes(), words.rows(), np.diff(words.first)
    found, of = np.empty(0, np.uint64), np.empty(0, np.int64)
    if len(hashes) >= n:
        whole = rows[:len(hashes) - n + 1] == rows[n - 1:]
        found, of = sequences(hashes, n)[whole], rows[:len(hashes) - n + 1][whole]
    short = np.flatnonzero((count > 0) & (count < n))
    if len(short):
        alone = np.array([mix(np.bitwise_xor.reduce(
            mix(hashes[a:a + c] + np.arange(c, dtype=np.uint64)), keepdims=True))[0]
            for a, c in zip(words.first[short], count[short], strict=True)], np.uint64)
        found, of = np.concatenate([found, alone]), np.concatenate([of, short])
        order = np.argsort(of, kind="stable")
        found, of = found[order], of[order]
    return found, of


def _bands(shingle: int, bands: int, rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, of = shingles(part.column("text"), shingle)
                # Every shingle weighs 1, however often the text has it; its repeats bring the same darts.
                keys = band_keys(signatures(found, np.ones(len(found)), of, part.num_rows, bands * rows), rows)
                has = np.bincount(of, minlength=part.num_rows) > 0
                ends = np.concatenate([[0], np.cumsum(has * bands)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column("text_key"), pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[has].ravel().view(np.int64))),
                ], names=["text_key", "bands"])

    return sign


def _shingle_sets(shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, of = shingles(part.column("text"), shingle)
                _, first = np.unique(found ^ mix(of.astype(np.uint64) + np.uint64(1)), return_index=True)
                first.sort()
                sizes = np.bincount(of[first], minlength=part.num_rows)
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column("text_key"), part.column("component"), pa.array(sizes),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(found[first].view(np.int64))),
                ], names=["text_key", "component", "size", "shingles"])

    return collect


def _similar(shingle: int, least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                (x, of_x), (y, of_y) = (shingles(part.column(c), shingle) for c in ("text_a", "text_b"))
                alike = []
                for a, b, c, d in zip(*(np.searchsorted(of, np.arange(part.num_rows) + k) for of in (of_x, of_y) for k in (0, 1)), strict=True):
                    one, two = np.unique(x[a:b]), np.unique(y[c:d])
                    both = len(np.intersect1d(one, two, assume_unique=True))
                    alike.append(both >= least * (len(one) + len(two) - both))
                keep = pa.array(alike, pa.bool_())
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b")], names=["a", "b"]).filter(keep)

    return compare


def _links(pairs: DataFrame, texts: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """The pairs (a, b) of text keys whose texts are similar enough."""
    first = texts.select(F.col("text_key").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("text_key").alias("b"), F.col("text").alias("text_b"))
    return cut_lineage(pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")
                       .mapInArrow(_similar(shingle, similarity), "a binary, b binary"))


def _pairs_by_rare_shingles(rest: DataFrame, texts: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """Pairs (a, b) from `rest` (text_key, component) that may be similar but are of different components.

    With shingles ordered from rare to common, the first that two similar sets
    share comes early in both: what lies before it, each has alone.  Texts made
    from one text by many changes start with changes of their own, so even a
    large group of them brings few pairs, and no similar pair is lost.
    """
    sets = cut_lineage(rest.join(texts.select("text_key", "text"), "text_key").select("text_key", "component", "text")
                       .mapInArrow(_shingle_sets(shingle), "text_key binary, component binary, size long, shingles array<long>")
                       .select("text_key", "component", "size", F.explode("shingles").alias("shingle")))
    spread = cut_lineage(sets.groupBy("shingle").agg(F.count("*").alias("n"), (F.min("component") < F.max("component")).alias("mixed")))
    early = (sets.join(spread, "shingle").groupBy("text_key", "component", "size")
             .agg(F.array_sort(F.collect_list(F.struct("n", "shingle", "mixed"))).alias("shingles"))
             .select("text_key", "component", "size", F.posexplode(F.slice("shingles", F.lit(1), (F.col("size") * (1 - similarity) + 1e-9).cast("int") + 1)))
             .where("col.mixed").withColumn("left", F.col("size") - F.col("pos")))
    # How early depends on both sizes, so texts meet by shingle and classes of size.
    ratio = 1.05
    reach = math.ceil(-math.log(similarity) / math.log(ratio))
    own = F.floor(F.log("size") / math.log(ratio) + 1e-9)
    shared = similarity / (1 + similarity) - 1e-9
    met = (early.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.col("own") - reach, F.col("own") + reach)))
           .where(F.col("left") >= shared * (F.col("size") + F.greatest(similarity * F.col("size"), F.pow(F.lit(ratio), "other") - 1e-6)))
           .select("text_key", "component", "size", "left", F.struct("col.shingle", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).alias("place")))
    met = cut_lineage(met)
    # Of two components at a place, one is not its largest: only those texts look for partners.
    largest = (met.groupBy("place", "component").agg(F.count("*").alias("n"))
               .groupBy("place").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("components")).where("components > 1"))
    met = cut_lineage(met.join(largest, "place"))
    one, two = met.where("component <> largest").alias("x"), met.alias("y")
    return (one.join(two, (F.col("x.place") == F.col("y.place")) & (F.col("x.component") != F.col("y.component"))
                     & (F.least("x.left", "y.left") >= shared * (F.col("x.size") + F.col("y.size"))))
            .select(F.least("x.text_key", "y.text_key").alias("a"), F.greatest("x.text_key", "y.text_key").alias("b")).distinct())


def similar_text_classes(texts: DataFrame, shingle: int = SHINGLE, similarity: float = SIMILARITY,
                         bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """(node, component) for each distinct text that is linked to another one."""
    signed = texts.mapInArrow(_bands(shingle, bands, band_rows), "text_key binary, bands array<long>")
    entries = cut_lineage(signed.select("text_key", F.explode("bands").alias("band")))
    sizes = cut_lineage(entries.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"))
    common = cut_lineage(entries.join(sizes, "band"))
    # The text that a group's copies were made from meets more of them than they meet each other.
    met = common.groupBy("text_key").agg(F.sum("n").alias("met"))
    hubs = cut_lineage(common.select("band", "text_key").join(met, "text_key").groupBy("band")
                       .agg(F.max(F.struct("met", "text_key")).alias("hub")).select("band", F.col("hub.text_key").alias("a")))
    shared = cut_lineage(common.select("band", "text_key").join(hubs, "band"))
    pairs = shared.where("a <> text_key").select("a", F.col("text_key").alias("b")).distinct()
    links = _links(pairs, texts, shingle, similarity)
    classes = connected_components(links)

    # What shares a band without sharing a class by now.
    labelled = cut_lineage(shared.join(classes, F.col("text_key") == F.col("node"), "left")
                           .select("band", "text_key", F.coalesce("component", "text_key").alias("component")))
    mixed = labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("band")
    rest = cut_lineage(labelled.join(mixed, "band").select("text_key", "component").distinct())
    late = _links(_pairs_by_rare_shingles(rest, texts, shingle, similarity), texts, shingle, similarity)
    return classes if late.isEmpty() else connected_components(links.unionAll(late))


def near_duplicate_classes(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", **options) -> DataFrame:
    """Per document: (id_col, class_id, class_size, text_key, class_key).

    `class_id` is the smallest id of the class, `class_size` its documents.
    Null texts count as empty, and empty texts equal each other.  A document
    without an id belongs to its class; a class without any id has a null
    class_id and is told apart by `class_key`.
    """
    texts = store_distinct_texts(docs, text_col)
    classes = similar_text_classes(texts, **options)
    keyed = docs.select(F.col(id_col), text_key(text_col).alias("text_key"))
    per_text = keyed.groupBy("text_key").agg(F.min(id_col).alias("low"), F.count("*").alias("n"))
    members = cut_lineage(per_text.join(classes, F.col("text_key") == F.col("node"), "left")
                          .select("text_key", F.coalesce("component", "text_key").alias("class_key"), "low", "n"))
    totals = members.groupBy("class_key").agg(F.min("low").alias("class_id"), F.sum("n").alias("class_size"))
    known = cut_lineage(members.select("text_key", "class_key").join(totals, "class_key"))
    return keyed.join(known, "text_key").select(id_col, "class_id", "class_size", "text_key", "class_key")


def keep_one_of_each_class(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", **options) -> DataFrame:
    """The documents with one row per class: the one with the smallest id.

    Rows without an id come last, and ties go by the rest of the row.
    """
    texts = store_distinct_texts(docs, text_col)
    classes = similar_text_classes(texts, **options)
    others = [c for c in docs.columns if c != text_col]
    rank = F.struct(F.col(id_col).isNull(), F.col(id_col), F.xxhash64(*others))
    best = (docs.select(text_key(text_col).alias("text_key"), F.struct(*others, F.col(text_col).isNull().alias("no text")).alias("row"), rank.alias("rank"))
            .groupBy("text_key").agg(F.min_by("row", "rank").alias("row"), F.min("rank").alias("rank"))
            .join(classes, F.col("text_key") == F.col("node"), "left")
            .groupBy(F.coalesce("component", "text_key").alias("class_key"))
            .agg(F.min_by(F.struct("text_key", "row"), "rank").alias("best")).select("best.*"))
    return best.join(texts.select("text_key", "text"), "text_key").select(*[
        F.when(~F.col("row.no text"), F.col("text")).alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c)
        for c in docs.columns])


def near_duplicate_report(spark, sf_dir: str) -> DataFrame:
    """Each document's class of near duplicates."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicate_classes(docs).select("doc_id", "class_id", "class_size")
