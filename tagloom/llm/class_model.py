"""A class-based bigram model: how likely texts are, judged by the whole corpus.

Every word belongs to a class.  A text's probability is the product of class
transitions and word emissions, P(class | class before) * P(word | class).

Classes come from exchange clustering.  The bigram counts between the
FREQUENT_WORDS most frequent words fit one task whatever the corpus size;
there words move between classes, one by one, while that makes the bigrams
likelier.  All other words, millions of them, then move in one distributed
exchange: each joins the class that fits the frequent words before it best.

Texts are read in blocks of a few million tokens.  A block needs the counts and
classes of its own words only, so no task ever holds the vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm.words import slices, split_words
from tagloom.session import cut_lineage

FREQUENT_WORDS = 2048
CLASSES = 64
SWEEPS = 12
BLOCK_TOKENS = 2_000_000
#: The end of a text, also what stands before its first word: a token of its own class.
END = CLASSES
#: Strength of the class frequencies in the smoothed transitions.
SMOOTHING = 20.0
#: A token's class takes 7 bits; the eighth marks words that the corpus has once.
ONCE = 0x80
UNKNOWN = 0xFF


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, A to Z lower-cased, and where each text's words start and end."""
    words = split_words(texts)
    upper = (words.data >= 65) & (words.data <= 90)
    words.data = words.data + (upper * 32).astype(np.uint8)
    return words.hashes().view(np.int64), words.first


def _to_blocks(schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn texts into word numbers of their block; a row without text lists a block's words."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, size = TaskContext.get().partitionId() << 32, [], 0

        def block() -> pa.RecordBatch:
            words, codes = np.unique(np.concatenate([t for _, t, _ in waiting]), return_inverse=True)
            learn = np.concatenate([np.repeat(p.column("learn").to_numpy(zero_copy_only=False), np.diff(f)) for p, _, f in waiting])
            counts = np.bincount(codes[learn], minlength=len(words))
            codes, at, texts = codes.astype("<i4"), 0, []
            for _, _, first in waiting:
                texts += [codes[at + a:at + b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                at += first[-1]
            ids = pa.concat_arrays([p.column("id") for p, _, _ in waiting] + [pa.nulls(1, schema.field("id").type)])
            learned = pa.concat_arrays([p.column("learn") for p, _, _ in waiting] + [pa.nulls(1, pa.bool_())])
            return pa.RecordBatch.from_arrays([
                pa.array(np.full(len(ids), number)), ids, learned, pa.array([*texts, None], pa.binary()),
                pa.array([None] * len(texts) + [words.tobytes()], pa.binary()),
                pa.array([None] * len(texts) + [counts.astype("<i8").tobytes()], pa.binary())], schema=schema)

        for batch in batches:
            for part in slices(batch, "text"):
                tokens, first = _tokens(part.column("text"))
                waiting.append((part.select(["id", "learn"]), tokens, first))
                size += len(tokens)
                if size >= BLOCK_TOKENS:
                    yield block()
                    number, waiting, size = number + 1, [], 0
        if waiting:
            yield block()

    return blocks


def _list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per block and word from the blocks' packed lists."""
    for batch in batches:
        for block, words, counts in zip(*[batch.column(c).to_pylist() for c in ("block", "words", "counts")], strict=True):
            words, counts = np.frombuffer(words, "<i8"), np.frombuffer(counts, "<i8")
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(words), block)), pa.array(np.arange(len(words), dtype=np.int32)),
                                              pa.array(words), pa.array(counts)], names=["block", "code", "word", "n"])


def _numbered(tokens: np.ndarray, first: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens with an end before each text, as places in the sorted `frequent`.

    Ends are len(frequent), other words -1.  Also returns the places' tokens.
    """
    ends = first[:-1] + np.arange(len(first) - 1)
    places = np.ones(len(tokens) + len(ends), bool)
    places[ends] = False
    found = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
    numbers = np.full(len(places), len(frequent))
    numbers[places] = np.where(frequent[found] == tokens, found, -1)
    words = np.zeros(len(places), np.int64)
    words[places] = tokens
    return numbers, words


def _count_bigrams(frequent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Bigrams between frequent words and ends, summed over the task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value
        side = len(known) + 1
        counts = np.zeros(side * side, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                numbers, _ = _numbered(*_tokens(part.column("text")), known)
                numbers = np.append(numbers, side - 1)
                pairs = numbers[:-1] * side + numbers[1:]
                cells, times = np.unique(pairs[(numbers[:-1] >= 0) & (numbers[1:] >= 0)], return_counts=True)
                counts[cells] += times
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], names=["cell", "n"])

    return count


def exchange(counts: np.ndarray, classes: int, sweeps: int = SWEEPS) -> np.ndarray:
    """Classes of words, given their bigram counts; the last row and column are the end's.

    Words come by falling frequency and start in turn in each class.  Each
    moves to the class that makes all class bigrams likeliest, until a sweep
    moves none.  The end stays alone in the last class.
    """
    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    words, counts = len(counts) - 1, counts.astype(float)
    of = np.append(np.arange(words) % classes, classes)
    member = np.eye(classes + 1)[of]
    pairs = member.T @ counts @ member
    for _ in range(sweeps):
        moved = 0
        for w in range(words):
            after = np.bincount(of, counts[w], classes + 1)
            before = np.bincount(of, counts[:, w], classes + 1)
            home, twice = of[w], counts[w, w]
            after[home] -= twice
            before[home] -= twice
            pairs[home] -= after
            pairs[:, home] -= before
            pairs[home, home] -= twice
            rows, columns = pairs.sum(1) + before, pairs.sum(0) + after
            diagonal = np.diag(pairs)
            gain = ((f(pairs + after) - f(pairs)).sum(1) + (f(pairs.T + before) - f(pairs.T)).sum(1)
                    - f(diagonal + after) - f(diagonal + before) + f(diagonal) + f(diagonal + after + before + twice)
                    - f(rows + after.sum() + twice) + f(rows) - f(columns + before.sum() + twice) + f(columns))
            best = int(np.argmax(gain[:classes]))
            if gain[best] <= gain[home] + 1e-6:
                best = home
            pairs[best] += after
            pairs[:, best] += before
            pairs[best, best] += twice
            of[w] = best
            moved += best != home
        if not moved:
            break
    return of


def _cluster(side: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Exchange the frequent words' classes; a row per word and one, numbered -1, with the class bigrams."""

    def cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(side * side, np.int64)
        for batch in batches:
            counts[batch.column("cell").to_numpy()] = batch.column("n").to_numpy()
        counts = counts.reshape(side, side)
        order = np.append(np.argsort(-counts.sum(1)[:-1], kind="stable"), side - 1)
        of = np.empty(side, np.int64)
        of[order] = exchange(counts[np.ix_(order, order)], CLASSES)
        member = np.eye(CLASSES + 1)[of]
        pairs = (member.T @ counts @ member).astype(np.int64).ravel()
        yield pa.RecordBatch.from_arrays([pa.array([*range(side), -1], pa.int64()), pa.array([*([int(c)] for c in of), pairs], pa.list_(pa.int64()))],
                                         names=["number", "classes"])

    return cluster


def _find_contexts(frequent, classes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For words that aren't frequent: how often which class is the nearest one before them."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", times=8):
                numbers, words = _numbered(*_tokens(part.column("text")), frequent.value)
                nearest = np.maximum.accumulate(np.where(numbers >= 0, np.arange(len(numbers)), 0))
                rare = np.flatnonzero(numbers < 0)
                before = classes.value[numbers[nearest[rare]]]
                order = np.lexsort((before, words[rare]))
                word, before = words[rare][order], before[order]
                new = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (before[1:] != before[:-1])])[:len(word)])
                yield pa.RecordBatch.from_arrays([pa.array(word[new]), pa.array(before[new].astype(np.int16)),
                                                  pa.array(np.diff(np.append(new, len(word))))], names=["word", "before", "n"])

    return find


def _place(fits: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The class that fits each word's contexts best; fits[before, class] is a log ratio."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.repeat(np.arange(batch.num_rows), batch.column("seen").value_lengths().to_numpy(zero_copy_only=False))
            before, n = (c.to_numpy(zero_copy_only=False) for c in batch.column("seen").flatten().flatten())
            score = np.zeros((batch.num_rows, fits.shape[1]))
            np.add.at(score, at, fits[before] * n[:, None])
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(score.argmax(1).astype(np.int16))], names=["word", "class"])

    return place


def word_classes(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """(word, class) for the words of `counts` (word, n), learned from `texts` (text); words are hashes."""
    spark = texts.sparkSession
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).select("word").collect()
    if not top:
        return spark.createDataFrame([], "word long, class smallint")
    hashes = np.sort(np.array([r["word"] for r in top], np.int64))
    frequent, side = spark.sparkContext.broadcast(hashes), len(hashes) + 1
    cells = texts.mapInArrow(_count_bigrams(frequent), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found = {r["number"]: r["classes"] for r in cells.repartition(1).mapInArrow(_cluster(side), "number long, classes array<long>").collect()}
    of = np.array([found[k][0] for k in range(side)], np.int16)
    pairs = np.array(found[-1], float).reshape(CLASSES + 1, CLASSES + 1) + 0.1
    fits = np.log(pairs / pairs.sum(1, keepdims=True) / pairs.sum(0))[:, :CLASSES]
    seen = (texts.mapInArrow(_find_contexts(frequent, spark.sparkContext.broadcast(of)), "word long, before smallint, n long")
            .groupBy("word", "before").agg(F.sum("n").alias("n")).groupBy("word").agg(F.collect_list(F.struct("before", "n")).alias("seen")))
    known = spark.createDataFrame([(int(w), int(c)) for w, c in zip(hashes, of[:-1], strict=True)], "word long, class smallint")
    return seen.mapInArrow(_place(fits), "word long, class smallint").unionAll(known)


def _read_block(schema: pa.Schema, total: int, distinct: int, ends: int, sizes: np.ndarray) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Per text of a block: token counts, base score, summed emissions and classes."""

    def base(n: np.ndarray) -> np.ndarray:
        return np.log10((n + 0.5) / (total + 0.5 * (distinct + 1)))

    def read(texts: pa.Table, words: pa.Table) -> pa.Table:
        code = words.column("code").to_numpy()
        n, of = np.zeros(len(code), np.int64), np.zeros(len(code), np.int64)
        n[code], of[code] = words.column("n").to_numpy(), words.column("class").to_numpy()
        plain = base(n)
        emitted = np.where(n > 0, np.log10(np.maximum(n, 1) / sizes[of]), 0)
        steps = np.where(n > 0, np.where(n == 1, of | ONCE, of), UNKNOWN).astype(np.uint8)
        out = []
        for codes in texts.column("codes").to_pylist():
            codes = np.frombuffer(codes, "<i4")
            out.append((len(codes) + 1, int((n[codes] > 0).sum()) + (ends > 0), float(plain[codes].sum() + base(np.int64(ends))),
                        float(emitted[codes].sum()), steps[codes].tobytes()))
        columns = [texts.column("id").combine_chunks(), texts.column("learn").combine_chunks(), *zip(*out, strict=True)]
        return pa.Table.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return read


def _steps(path: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A text's steps, its end included, and the last known class before each."""
    steps = np.append(np.frombuffer(path, np.uint8), END)
    known = np.where(steps != UNKNOWN, np.arange(1, len(steps) + 1), 0)
    before = np.append(END, steps & ~np.uint8(ONCE))[np.append(0, np.maximum.accumulate(known)[:-1])]
    return steps, before


def _count_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for path in batch.column("path").to_pylist():
            steps, before = _steps(path)
            counts += np.bincount(before.astype(np.int64) << 8 | steps, minlength=1 << 16)
    cells = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], names=["cell", "n"])


def transitions(counts: np.ndarray) -> np.ndarray:
    """log10 P(step | class before) for every step code, from counts[before, step].

    Words that the corpus has once stand for unknown ones: their share after a
    class is the probability of an unknown word there.
    """
    classes = counts[:, :ONCE] + counts[:, ONCE:]
    total = classes.sum(1, keepdims=True)
    unknown = (counts[:, ONCE:].sum(1, keepdims=True) + 0.5) / (total + 1)
    overall = classes.sum(0) / max(1, classes.sum())
    known = (1 - unknown) * (classes + SMOOTHING * overall) / (total + SMOOTHING)
    table = np.log10(np.maximum(np.concatenate([known, known], axis=1), 1e-300))
    table[:, UNKNOWN] = np.log10(unknown[:, 0])
    return table


def _scorer(table) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moves = []
            for path in batch.column("path").to_pylist():
                steps, before = _steps(path)
                moves.append(float(table.value[before, steps].sum()))
            columns = [c for c in batch.schema.names if c not in ("emitted", "path")]
            total = pa.array(np.array(moves) + batch.column("emitted").to_numpy())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in columns], total], names=[*columns, "score"])

    return score


def score_texts(docs: DataFrame, learn: Column, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Per row of `docs`: (id_col, learned, n_tokens, n_known, train_tokens, base_score, score, perplexity).

    The model learns from the rows where `learn` holds.  A text's tokens are
    its words, A to Z lower-cased, and one end; null and empty texts are that
    end alone.  Words that were never learned count as one unknown word.
    `score` is the text's log10 probability and `base_score` that of a smoothed
    word-frequency model.  Rows are scored one by one, whether ids repeat or
    are null; other columns play no part.  Without any row to learn from, every
    word is unknown.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(f"`{text_col}`").alias("text"))
    kind, arrow = rows.schema["id"].dataType.simpleString(), rows.select("id").limit(0).toArrow().schema.field(0).type
    schema = pa.schema([("block", pa.int64()), ("id", arrow), ("learn", pa.bool_()), ("codes", pa.binary()), ("words", pa.binary()), ("counts", pa.binary())])
    blocks = cut_lineage(rows.mapInArrow(_to_blocks(schema), f"block long, id {kind}, learn boolean, codes binary, words binary, counts binary"))
    listed = (blocks.where("words IS NOT NULL").select("block", "words", "counts").mapInArrow(_list_words, "block long, code int, word long, n long"))
    counts = cut_lineage(listed.where("n > 0").groupBy("word").agg(F.sum("n").alias("n")))
    classes = word_classes(rows.where("learn").select("text"), counts)
    vocabulary = cut_lineage(counts.join(classes, "word", "left").withColumn("class", F.coalesce("class", F.lit(0).cast("smallint"))))
    sizes = np.ones(CLASSES + 1)
    distinct, total = 0, 0
    for r in vocabulary.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        sizes[r["class"]], distinct, total = r["n"], distinct + r["words"], total + r["n"]
    ends = rows.where("learn").count()
    distinct, total = distinct + (ends > 0), total + ends

    looked_up = listed.select("block", "code", "word").join(vocabulary, "word", "left").select(
        "block", "code", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("class", F.lit(0)).alias("class"))
    read = pa.schema([("id", arrow), ("learn", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                      ("base_score", pa.float64()), ("emitted", pa.float64()), ("path", pa.binary())])
    texts = blocks.where("codes IS NOT NULL").select("block", "id", "learn", "codes")
    paths = cut_lineage(texts.groupBy("block").cogroup(looked_up.groupBy("block")).applyInArrow(
        _read_block(read, total, distinct, ends, sizes),
        f"id {kind}, learn boolean, n_tokens long, n_known long, base_score double, emitted double, path binary"))
    steps = np.zeros(1 << 16)
    for r in paths.where("learn").select("path").mapInArrow(_count_steps, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        steps[r["cell"]] = r["n"]
    table = spark.sparkContext.broadcast(transitions(steps.reshape(256, 256)))
    scored = paths.mapInArrow(_scorer(table), f"id {kind}, learn boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), F.col("learn").alias("learned"), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                         "base_score", "score", F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"))


def text_scores(spark, sf_dir: str) -> DataFrame:
    """Scores of all documents, learned from four fifths of them; the checksum of the id chooses."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")
