"""Toxicity of texts by a string-kernel support vector machine.

Two words are alike in so far as they share subsequences of three letters;
letters far apart count less, so an insult stays recognisable with characters
put between its letters.  Nyström landmarks, the words most typical of toxic
training texts, turn a sentence into numbers: its greatest likeness to each.  A
linear support vector machine judges sentences, and a text is as toxic as its
worst one.  Words that resemble no landmark cannot change a verdict, so the
machine only sees sentences with one that does.

Some languages build insults from one stem with ever new endings.  One such word
means little, several in a text do, so the machine is also told how many words
of a text begin with each typical stem.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.words import slices, split_words
from tagloom.session import cut_lineage

TRAINING_TEXTS = 4000
LANDMARKS = 24
STEM_LETTERS = range(3, 9)
#: Texts with fewer words count as this long: one word on a stem may be chance.
STEM_WORDS = 50
STEM_SCALE = 5.0
DECAY = 0.7
#: Likeness below this counts as none.
LEAST_LIKENESS = 0.5
TOXIC_SCORE = 0.3
REMEMBERED_WORDS = 1_000_000

_EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def normal(word: str) -> str:
    return _EDGES.sub("", word.lower())


def _codes(words: list[str]) -> np.ndarray:
    """Letters and digits as numbers; other characters only take up room."""
    table = np.zeros((len(words), max([1, *map(len, words)])), np.int32)
    for row, word in zip(table, words, strict=True):
        row[:len(word)] = [ord(c) if c.isalnum() else 0 for c in word]
    return table


def _kernel(a: np.ndarray, b: np.ndarray, decay: float) -> np.ndarray:
    """Weights of the three-letter subsequences that a (n, length) shares with b (n or 1, m, width)."""
    width = b.shape[2]
    steps = np.arange(width)
    reach = np.triu(decay ** np.maximum(steps[None] - steps[:, None], 0)) * decay ** 2
    shape = (len(a), b.shape[1], width)
    # one, two: weights of shared subsequences of that length, up to each place of b.
    one, two, total = np.zeros(shape), np.zeros(shape), np.zeros(shape[:2])
    for letters in a.T:
        same = (letters[:, None, None] == b) & (b != 0)
        total += (same[:, :, 1:] * two[:, :, :-1]).sum(axis=2) * decay ** 2
        pairs = np.zeros(shape)
        pairs[:, :, 1:] = same[:, :, 1:] * one[:, :, :-1]
        two = decay * two + pairs @ reach
        one = decay * one + same @ reach
    return total


def subsequence_kernel(words: list[str], others: list[str], decay: float = DECAY) -> np.ndarray:
    """Gap-weighted likeness of each word to each other one, by subsequences of three letters."""
    return _kernel(_codes(words), _codes(others)[None], decay)


def self_likeness(words: list[str], decay: float = DECAY) -> np.ndarray:
    codes = _codes(words)
    return _kernel(codes, codes[:, None], decay)[:, 0]


class Likeness:
    """Normalised kernel values of words against the landmarks; weak ones are 0."""

    def __init__(self, landmarks: list[str]) -> None:
        self.landmarks = landmarks
        self.codes = _codes(landmarks)
        self.own = np.sqrt(self_likeness(landmarks))
        self.masks = np.array([self._mask(w) for w in landmarks], np.int64)
        self.letters = np.bitwise_count(self.masks)
        self.sizes = np.array([len(w) for w in landmarks])

    @staticmethod
    def _mask(word: str) -> int:
        mask = 0
        for c in word:
            mask |= 1 << (ord(c) % 61)
        return mask

    def __call__(self, words: list[str]) -> np.ndarray:
        found = np.zeros((len(words), len(self.landmarks)))
        if not words:
            return found
        # Most words lack too many letters of every landmark, or are much longer.
        masks, sizes = (np.array([f(w) for w in words], np.int64)[:, None] for f in (self._mask, len))
        near = (np.bitwise_count(masks & self.masks) >= 0.8 * self.letters) & (sizes <= 2 * self.sizes)
        rows, marks = np.nonzero(near)
        for at in range(0, len(rows), 10_000):
            row, mark = rows[at:at + 10_000], marks[at:at + 10_000]
            some, place = np.unique(row, return_inverse=True)
            codes = _codes([words[k] for k in some])
            own = np.sqrt(_kernel(codes, codes[:, None], DECAY)[:, 0])
            found[row, mark] = _kernel(codes[place], self.codes[mark][:, None], DECAY)[:, 0] / np.maximum(own[place] * self.own[mark], 1e-12)
        found[found < LEAST_LIKENESS] = 0
        return found


def disguised(word: str) -> list[str]:
    """Ways to write a word with characters put in."""
    half = len(word) // 2
    return [".".join(word), f"{word[:half]}*{word[half:]}", word[:half] + word[half - 1:], f"{word[:half]}-{word[half:]}"]


class ToxicityModel:
    """`weights` has one number for each landmark, then one for each stem."""

    def __init__(self, likeness: Likeness, stems: list[str], weights: np.ndarray, bias: float, slope: float, offset: float) -> None:
        self.likeness, self.stems, self.weights, self.bias, self.slope, self.offset = likeness, stems, weights, bias, slope, offset
        self._known: dict[int, np.ndarray | None] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}}

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * margin + self.offset)))

    def _vectors(self, words: list[str]) -> np.ndarray:
        """Likeness of each word to the landmarks, then 1 for each stem that it begins with."""
        begins = np.zeros((len(words), len(self.stems)))
        every = tuple(self.stems)
        for k, word in enumerate(words):
            letters = word if word.isalnum() else "".join(filter(str.isalnum, word))
            if letters.startswith(every):
                begins[k] = [letters.startswith(stem) for stem in every]
        return np.hstack([self.likeness(words), begins])

    def sentences(self, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """For each text the likeness vectors of its sentences that have any, and how much it uses each stem."""
        words = split_words(texts)
        names, at, where = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        known, names = self._known, names.tolist()
        new = [k for k, name in enumerate(names) if name not in known]
        data = words.data
        for k, vector in zip(new, self._vectors([normal(data[words.starts[i]:words.ends[i]].tobytes().decode()) for i in at[new]]) if new else (), strict=True):
            known[names[k]] = vector if vector.any() else None
        hit = np.array([known[name] is not None for name in names], bool)
        found: list[dict[int, np.ndarray]] = [{} for _ in range(len(texts))]
        used = np.zeros((len(texts), len(self.stems)))
        rows, marks = words.rows(), len(self.likeness.landmarks)
        stops = np.cumsum(np.isin(data, np.frombuffer(b".!?\n", np.uint8)))
        for k in np.flatnonzero(hit[where]) if len(names) else ():
            own, sentence = found[rows[k]], int(stops[words.starts[k]])
            vector = known[names[where[k]]]
            used[rows[k]] += vector[marks:]
            if vector[:marks].any():
                own[sentence] = np.maximum(own[sentence], vector[:marks]) if sentence in own else vector[:marks]
        # What chance brings varies with the root of a text's length.
        used /= np.sqrt(np.maximum(np.diff(words.first)[:len(texts)], STEM_WORDS))[:, None]
        return [np.array(list(own.values())) for own in found], used

    def margins(self, texts: pa.Array) -> np.ndarray:
        found, used = self.sentences(texts)
        marks = len(self.likeness.landmarks)
        worst = np.array([max([0.0, *(own @ self.weights[:marks])]) if len(own) else 0.0 for own in found])
        return worst + used @ self.weights[marks:] + self.bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.probability(self.margins(texts))


def training_sample(docs: DataFrame, labels: DataFrame, most: int, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Distinct (text, toxic) of the `most` labelled texts whose hashes are smallest, stored.

    Labels meet the texts' hashes; only the chosen texts themselves are moved.
    """
    place = F.xxhash64(F.col(f"`{text_col}`")).alias("place")
    texts = docs.where(F.col(f"`{text_col}`").isNotNull()).select(F.col(f"`{id_col}`").alias("id"), place, F.col(f"`{text_col}`").alias("text"))
    marked = labels.where("toxic IS NOT NULL").select(F.col(f"`{id_col}`").alias("id"), F.col("toxic").cast("int").alias("toxic"))
    smallest = texts.select("id", "place").join(marked, "id").select("place").distinct().orderBy("place").limit(most)
    last = smallest.agg(F.max("place")).first()[0]
    chosen = texts.where(F.col("place") <= F.lit(last)).join(marked, "id")
    return cut_lineage(chosen.groupBy("place", "toxic").agg(F.first("text").alias("text")).select("text", "toxic"))


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each text, and the stems that two or more of its words begin with."""
    for batch in batches:
        for part in slices(batch, "text"):
            rows, terms, stems = [], [], []
            for row, text in enumerate(part.column("text").to_pylist()):
                words = {normal(word) for word in text.split()}
                begun = Counter(word[:n] for word in words for n in STEM_LETTERS if len(word) >= n)
                for is_stem, found in ((False, [w for w in words if 4 <= len(w) <= 20]), (True, [stem for stem, n in begun.items() if n > 1])):
                    terms += found
                    stems += [is_stem] * len(found)
                    rows += [row] * len(found)
            of = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("place").take(of), part.column("toxic").take(of), pa.array(terms, pa.string()), pa.array(stems, pa.bool_())],
                                             names=["place", "toxic", "term", "is_stem"])


def _surprise(toxic: float, clean: float, share: float) -> float:
    """How unlikely it is, as a logarithm, that chance puts a term into so many toxic texts; 0 if they are not more than their share."""
    every = toxic + clean
    if toxic <= every * share:
        return 0.0
    return toxic * math.log(toxic / (every * share)) + (clean * math.log(clean / (every * (1 - share))) if clean else 0.0)


def choose_landmarks(sample: DataFrame, n: int = LANDMARKS) -> tuple[list[str], list[str]]:
    """(words, stems) that far more toxic texts have than chance explains, at most `n` of each.

    Each choice halves the weight of the toxic texts that have it, so the next
    one is typical of those that the choices so far explain least: a language
    with few texts gets its own.
    """
    every, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    terms = cut_lineage(sample.select(F.xxhash64("text").alias("place"), "text", "toxic").mapInArrow(_terms, "place long, toxic int, term string, is_stem boolean")
                        .groupBy("term", "is_stem").agg(F.sum(1 - F.col("toxic")).alias("clean"), F.collect_list(F.when(F.col("toxic") == 1, F.col("place"))).alias("places")))
    # With so many terms, chance alone makes some look typical.
    least, share = math.log(20 * (terms.count() + 1)), (toxic + 1) / (every + 2)
    count, clean = F.size("places"), F.col("clean")
    surprise = (count * F.log(count / ((count + clean) * share))
                + F.when(clean > 0, clean * F.log(clean / ((count + clean) * (1 - share)))).otherwise(0))
    rows = terms.where((count > 2) & (count > (count + clean) * share)).where(surprise >= least).orderBy("is_stem", F.desc(F.length("term")), "term").collect()
    numbers: dict[int, int] = {}
    places = [np.array([numbers.setdefault(p, len(numbers)) for p in r.places]) for r in rows]
    weights, rest = np.ones(len(numbers)), toxic - len(numbers)
    chosen: tuple[list[str], list[str]] = ([], [])
    left = set(range(len(rows)))
    while left:
        share = (weights.sum() + rest + 1) / (weights.sum() + rest + every - toxic + 2)
        best = max(sorted(left), key=lambda k: _surprise(weights[places[k]].sum(), rows[k].clean, share))
        if weights[places[best]].sum() < 1 or not _surprise(weights[places[best]].sum(), rows[best].clean, share):
            break
        left.remove(best)
        if len(chosen[rows[best].is_stem]) < n:
            term = rows[best].term
            chosen[rows[best].is_stem].append(term)
            weights[places[best]] /= 2
            if rows[best].is_stem:
                # What continues a stem is counted with it, and its own beginnings tell less.
                left = {k for k in left if not rows[k].term.startswith(term) and not (rows[k].is_stem and term.startswith(rows[k].term))}
    return chosen[0] or ["toxic"], chosen[1]


def _worst_sentences(sample: DataFrame, model: ToxicityModel) -> tuple[list[np.ndarray], list[int]]:
    """(likeness vector of the worst sentence and use of stems, label) of each text: a text is judged by these, and so it is learnt by them."""
    blank = np.zeros(len(model.likeness.landmarks))

    def worst(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sentences, used = model.sentences(part.column("text"))
                found = [np.concatenate([max(own, key=np.max) if len(own) else blank, stems]) for own, stems in zip(sentences, used, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array([v.tolist() for v in found], pa.list_(pa.float64())), part.column("toxic")], names=["vector", "toxic"])

    rows = sample.mapInArrow(worst, "vector array<double>, toxic int").orderBy("vector", "toxic").collect()
    return [np.array(r.vector) for r in rows], [r.toxic for r in rows]


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS, text_col: str = "text", id_col: str = "doc_id") -> ToxicityModel:
    """Learn from at most `most` distinct texts of `docs` that have a label in `labels` (id_col, toxic).

    Texts stay on the executors; the driver gets one short vector for each.
    Null texts and labels are left out.  Where nothing tells toxic texts from
    clean ones, every text scores the share of toxic ones, but at least 0.01 and
    at most 0.99.
    """
    sample = training_sample(docs, labels, most, text_col, id_col)
    landmarks, stems = choose_landmarks(sample)
    likeness, marks = Likeness(landmarks), len(landmarks)
    blank = np.zeros(marks + len(stems))
    worst, labels = _worst_sentences(sample, ToxicityModel(likeness, stems, blank, 0.0, 1.0, 0.0))
    by_word = defaultdict(list)
    for vector, label in zip(worst, labels, strict=True):
        if vector[:marks].any():
            by_word[landmarks[int(vector[:marks].argmax())]].append(label)
    strong = [w for w, seen in by_word.items() if np.mean(seen) > 0.8]
    altered = [np.concatenate([v, blank[marks:]]) for v in likeness([normal(v) for w in strong for v in disguised(w)])]
    # Toxic texts that resemble no landmark teach nothing.
    examples = [(v, y) for v, y in [*zip(worst, labels, strict=True), *((v, 1) for v in altered)] if v.any() or not y]
    if len({y for _, y in examples}) < 2:
        share = min(max(sum(labels) / max(1, len(labels)), 0.01), 0.99)
        return ToxicityModel(likeness, stems, blank, 0.0, 1.0, float(np.log(share / (1 - share))))
    spark = docs.sparkSession
    # Nyström: the landmarks' own likeness takes what they share out of the numbers.
    values, vectors = np.linalg.eigh(likeness(landmarks))
    spread = np.eye(len(blank))
    spread[:marks, :marks] = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    # A text with few words on a stem differs little from one with several; larger numbers let the machine tell them apart.
    spread[marks:, marks:] *= STEM_SCALE
    table = spark.createDataFrame([(Vectors.dense(v @ spread), float(y)) for v, y in examples],
                                  ["features", "label"]).coalesce(1).cache()
    machine = LinearSVC(maxIter=40, regParam=0.001, standardization=False).fit(table)
    weights, bias = spread @ machine.coefficients.toArray(), float(machine.intercept)
    margins = [(Vectors.dense([float(v @ weights + bias)]), float(y)) for v, y in zip(worst, labels, strict=True)]
    scale = LogisticRegression(maxIter=40, regParam=0.0001).fit(spark.createDataFrame(margins, ["features", "label"]).coalesce(1))
    return ToxicityModel(likeness, stems, weights, bias, float(scale.coefficients[0]), float(scale.intercept))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """`docs` without the text, with `score` from 0 to 1; null and empty texts get that of a text without insults.

    A column `score` that `docs` has already is replaced.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "score")]
    rows = docs.select(F.struct(*others).alias("row"), F.col(f"`{text_col}`").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 8):
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(model.scores(part.column("text")), pa.float64())], names=["row", "score"])

    return rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, score double").select("row.*", "score")


def toxicity_scores(spark, sf_dir: str) -> DataFrame:
    """Score every document; a fixed quarter of the ids is held out of training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = train(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
