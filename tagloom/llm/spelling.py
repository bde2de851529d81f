"""Groups spellings of one word: rare words that differ by one letter from a frequent one.

Which words differ by one letter is found with pivotal letter pairs.  All pairs
of neighbouring letters are ranked, rare ones first.  A word's prefix is its
pairs up to the third by rank; its two pivots are disjoint pairs of the prefix,
chosen for the least total frequency.  One edit can't destroy both pivots, so
the one that survives is in the other word, and in its prefix if that reaches
as far in the ranking.  An edit also leaves everything on one side of a
surviving pair as it was.  The index therefore holds a pair with its distance
from the untouched end, and the rest of the word with at most one letter left
out.  An index place gathers only words of nearly the same letters, however
large the vocabulary is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.words import slices
from tagloom.session import cut_lineage

#: A word is a longest run of these letters; only A to Z are lower-cased.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 5
MIN_COUNT = 3
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 400_000
#: Texts of more characters are read word by word instead of as one list.
LONG_TEXT = 4_000_000


def lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def passed_on() -> pa.RecordBatch:
        words = [w for w in counts if len(w) >= MIN_LETTERS]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())],
                                          names=["word", "n"])

    for batch in batches:
        for part in slices(batch, "text"):
            for text in part.column("text").to_pylist():
                if text:
                    text = lower_ascii(text)
                    counts.update(LETTERS.findall(text) if len(text) < LONG_TEXT else (m.group() for m in LETTERS.finditer(text)))
            if len(counts) > COUNTED_WORDS:
                yield passed_on()
                counts.clear()
    yield passed_on()


def count_words(docs: DataFrame, text_col: str = "text", min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): the words of at least MIN_LETTERS letters that occur `min_count` times."""
    return (docs.select(F.col(f"`{text_col}`").alias("text")).mapInArrow(_count_words, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def pivots(places: list[int], cost: list[int]) -> tuple[int, int]:
    """Of the pairs that start at `places` (ascending), the two disjoint ones of least total cost.

    For each place, the best first pivot is the cheapest that ends before it.
    """
    best, first, waiting = (float("inf"), 0, 0), None, 0
    for place in places:
        while places[waiting] <= place - 2:
            if first is None or cost[places[waiting]] < cost[first]:
                first = places[waiting]
            waiting += 1
        if first is not None:
            best = min(best, (cost[first] + cost[place], first, place))
    return best[1], best[2]


def index_places(word: str, ranks: dict[str, tuple[int, int]]) -> tuple[int, set[str], set[str]]:
    """Where a word is looked up by its pivots, and where others find it by its prefix.

    Also returns the rank that its prefix reaches.  A place names the end that
    an edit leaves untouched, the pair's distance from it, and the letters.
    """
    size = len(word)
    rank, cost = zip(*[ranks[word[k:k + 2]] for k in range(size - 1)], strict=True)
    last = sorted(rank)[2]
    prefix = [k for k in range(size - 1) if rank[k] <= last]
    left, right = pivots(prefix, cost)
    shorter = [word[:k] + word[k + 1:] for k in range(size)]
    asked = {f"<{left} {x}" for x in [word, *shorter[right:]]} | {f">{size - right} {x}" for x in [word, *shorter[:right]]}
    offered = set()
    for k in prefix:
        offered.update(f"<{k} {x}" for x in [word, *shorter[k + 2:]])
        offered.update(f">{size - k} {x}" for x in [word, *shorter[:k]])
    return last, asked, offered


def _indexer(ranks, offers: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ranks.value
        for batch in batches:
            at, keys, reach = [], [], []
            for k, word in enumerate(batch.column("word").to_pylist()):
                last, asked, offered = index_places(word, known)
                places = offered if offers else asked
                keys += [xxhash.xxh64_intdigest(place) - (1 << 63) for place in places]
                at += [k] * len(places)
                reach += [last] * len(places)
            rows = pa.array(at, pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), batch.column("word").take(rows), batch.column("n").take(rows),
                                              pa.array(reach, pa.int32())], names=["place", "word", "n", "reach"])

    return index


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every two of `words` (word, n) that differ by one letter, both ways round.

    One letter inserted, deleted or replaced; letters are code points.  Words
    are distinct and of MIN_LETTERS letters or more.
    """
    # At most 90 letters, so the ranking never has more than 8,100 rows.
    pairs = (words.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")).alias("pair"))
             .groupBy("pair").count().collect())
    ranks = {r["pair"]: (k, r["count"]) for k, r in enumerate(sorted(pairs, key=lambda r: (r["count"], r["pair"])))}
    shared = words.sparkSession.sparkContext.broadcast(ranks)
    schema = "place long, word string, n long, reach int"
    asked, offered = (words.select("word", "n").mapInArrow(_indexer(shared, offers), schema).alias(name)
                      for name, offers in (("a", False), ("b", True)))
    # Spark takes the index for about as small as the list of words and would
    # send it whole to every executor, through the driver.
    met = (asked.join(offered.hint("merge"), F.expr("a.place = b.place AND a.reach <= b.reach AND a.word <> b.word"))
           .where("abs(length(a.word) - length(b.word)) <= 1 AND levenshtein(a.word, b.word) = 1")
           .select("a.word", "a.n", F.col("b.word").alias("near"), F.col("b.n").alias("near_n")))
    both = F.explode(F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return met.select(both.alias("x")).select("x.*").distinct()


def _follow(links: DataFrame) -> DataFrame:
    """(word, root) for `links` (word, form), following forms to the last.

    Each pass doubles the steps that a link spans.  Counts at least double with
    every form, so a handful of passes is enough for any corpus.
    """
    links = links.select("word", F.col("form").alias("root"))
    while True:
        links = cut_lineage(links)
        ahead = links.select(F.col("word").alias("at"), F.col("root").alias("ahead"))
        moved = links.join(ahead.hint("merge"), F.col("root") == F.col("at"), "left")
        if moved.where("ahead IS NOT NULL").isEmpty():
            return links
        links = moved.select("word", F.coalesce("ahead", "root").alias("root"))


def spelling_variants(docs: DataFrame, text_col: str = "text", min_count: int = MIN_COUNT) -> DataFrame:
    """Per word that occurs `min_count` times: (word, form, root, n, n_near, form_n).

    `form` is the most frequent word that differs by one letter (the first in
    code-point order among equals), if it is at least twice as frequent; else
    null, as `form_n`, its count.  `root` is where the forms lead in the end,
    the word itself without one.  `n_near` counts all words that differ by one
    letter.  Null and empty texts have no words; repeated rows count each time;
    an empty table gives no rows; other columns play no part.
    """
    words = cut_lineage(count_words(docs, text_col, min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    formed = F.expr("-best.less >= 2 * n")
    judged = cut_lineage(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, F.col("best.form")).alias("form"),
        F.when(formed, -F.col("best.less")).alias("form_n")))
    roots = _follow(judged.where("form IS NOT NULL"))
    return judged.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
