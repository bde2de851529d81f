"""Removal of passages that the corpus repeats.

A window is a fixed number of consecutive words.  Each word covered by a
window that also starts anywhere else in the corpus is removed, from every
place that has it.

Windows are counted by fingerprint, in two steps that keep the counting
small.  Each window names one of its short word sequences, the one with the
smallest hash: about one sequence in fourteen is ever named, and equal windows
name equal ones.  Only windows whose named sequence occurs twice are counted
themselves.

A value that many documents share must not fill one task.  Each batch of texts
therefore settles what it holds twice on its own and sends such a value on only
once, so a value meets as many rows as there are batches, not documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.texts import store_distinct_texts, text_key
from tagloom.llm.words import Words, sequences, slices, split_words
from tagloom.session import cut_lineage

WINDOW = 35
#: Words in the short sequences that stand for windows.
GRAM = 8

FOUND = "text_key binary, settled array<long>, open array<long>"


def _sliding(values: np.ndarray, n: int, best: np.ufunc) -> np.ndarray:
    """The least or greatest of each n consecutive values."""
    have = 1
    while have < n:
        step = min(have, n - have)
        values = best(values[:-step], values[step:])
        have += step
    return values


def _named(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes; starts of all windows; each one's named sequence; all named places.

    Windows reach over no row's end.
    """
    hashes, rows = words.hashes(), words.rows()
    if len(hashes) < window:
        none = np.empty(0, np.int64)
        return hashes, none, none.astype(np.uint64), none
    gram = min(GRAM, window)
    grams, span = sequences(hashes, gram), window - gram + 1
    least = _sliding(grams, span, np.minimum)
    inside = rows[:len(least)] == rows[window - 1:]
    # A place is named when it equals the least value of some window around it.
    around = np.zeros(len(least) + 2 * (span - 1), np.uint64)
    around[span - 1:span - 1 + len(least)] = np.where(inside, least, 0)
    named = np.flatnonzero(_sliding(around, span, np.maximum) == grams)
    return hashes, np.flatnonzero(inside), least[inside], named


def _settle(keys: list, copies: np.ndarray, rows: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """Split the values of a batch into those that it holds twice and the rest.

    The row without a key carries what the batch settled, once each.
    """
    distinct, where, times = np.unique(values, return_inverse=True, return_counts=True)
    times = times + np.bincount(where, copies[rows] > 1, len(distinct)).astype(np.int64) if len(values) else times
    twice = times[where] > 1

    def lists(chosen: np.ndarray) -> pa.Array:
        ends = np.searchsorted(rows[chosen], np.arange(len(keys) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(values[chosen].view(np.int64)))

    shared = pa.array([distinct[times > 1].view(np.int64)], pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays([
        pa.array([*keys, None], pa.binary()),
        pa.concat_arrays([lists(twice), shared]),
        pa.concat_arrays([lists(~twice), pa.array([[]], pa.list_(pa.int64()))]),
    ], names=["text_key", "settled", "open"])


def _finder(window: int, candidates: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Collect named sequences, or the windows whose named sequence is in `repeated`."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, rows, values = 0, [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
            for part in slices(batch, "text"):
                words = split_words(part.column("text"))
                hashes, starts, least, named = _named(words, window)
                of = words.rows()
                if candidates:
                    known = part.column("repeated").flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                    mine = np.isin(least, known)
                    starts = starts[mine]
                    rows.append(at + of[starts])
                    values.append(sequences(hashes, window)[starts] if len(starts) else values[0])
                else:
                    rows.append(at + of[named])
                    values.append(sequences(hashes, min(GRAM, window))[named] if len(named) else values[0])
                at += part.num_rows
            yield _settle(batch.column("text_key").to_pylist(), batch.column("copies").to_numpy(),
                          np.concatenate(rows), np.concatenate(values))

    return find


def _repeated(found: DataFrame) -> DataFrame:
    """Per text, its values that occur twice or more anywhere: (text_key, repeated)."""
    open_values = found.where("text_key IS NOT NULL").select("text_key", F.explode("open").alias("value"))
    elsewhere = found.where("text_key IS NULL").select(F.explode("settled").alias("value"))
    twice = (open_values.select("value", F.lit(1).alias("n"))
             .unionAll(elsewhere.select("value", F.lit(2).alias("n")))
             .groupBy("value").agg(F.sum("n").alias("n")).where("n > 1").select("value"))
    late = (open_values.join(twice, "value").groupBy("text_key")
            .agg(F.collect_list("value").alias("repeated")))
    early = found.where("text_key IS NOT NULL AND size(settled) > 0").select("text_key", F.col("settled").alias("repeated"))
    return late.unionAll(early).groupBy("text_key").agg(F.flatten(F.collect_list("repeated")).alias("repeated"))


def _cleaner(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"))
                hashes, count = words.hashes(), len(words.starts)
                covered = np.zeros(count + 1, np.int64)
                if count >= window:
                    rows = words.rows()
                    known = part.column("repeated").flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                    starts = np.flatnonzero(np.isin(sequences(hashes, window), known)
                                            & (rows[:count - window + 1] == rows[window - 1:]))
                    covered[starts] += 1
                    covered[starts + window] -= 1
                gone = np.cumsum(covered)[:count] > 0
                data, kept, removed = words.data.tobytes(), [], []
                for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                    stay = a + np.flatnonzero(~gone[a:b])
                    removed.append(int(b - a - len(stay)))
                    kept.append(b" ".join([data[s:e] for s, e in zip(words.starts[stay].tolist(), words.ends[stay].tolist(), strict=True)]))
                yield pa.RecordBatch.from_arrays([
                    part.column("text_key"), pa.array(np.diff(words.first).astype(np.int64)), pa.array(removed, pa.int64()),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ], names=["text_key", "n_words", "n_removed", "kept_text"])

    return clean


def clean_distinct_texts(docs: DataFrame, text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Per distinct text: (text_key, n_words, n_removed, kept_text).

    `kept_text` has the words that stay, joined by single spaces.  Null and
    wordless texts have no windows and keep nothing.  A text that several rows
    hold loses all its windows, as has a passage that a text repeats itself.
    """
    texts = store_distinct_texts(docs, text_col)
    named = cut_lineage(texts.mapInArrow(_finder(window, candidates=False), FOUND))
    windows = cut_lineage(texts.join(_repeated(named), "text_key")
                          .mapInArrow(_finder(window, candidates=True), FOUND))
    return (texts.join(_repeated(windows), "text_key", "left")
            .mapInArrow(_cleaner(window), "text_key binary, n_words long, n_removed long, kept_text string"))


def remove_repeated_passages(docs: DataFrame, text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """The documents with `text_col` reduced to the words that stay."""
    cleaned = cut_lineage(clean_distinct_texts(docs, text_col, window).select("text_key", "kept_text"))
    joined = docs.alias("d").join(cleaned.alias("c"), text_key(F.col(f"d.`{text_col}`")) == F.col("c.text_key"))
    return joined.select(*[F.col("c.kept_text").alias(c) if c == text_col else F.col(f"d.`{c}`") for c in docs.columns])


def repeated_passage_digest(spark, sf_dir: str) -> DataFrame:
    """Per document, how many words repeated passages take and a hash of what stays."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", text_key("text").alias("text_key"), "text")
    digests = cut_lineage(clean_distinct_texts(docs).select(
        "text_key", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")))
    return docs.select("doc_id", "text_key").join(digests, "text_key").drop("text_key")
