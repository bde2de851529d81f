"""Spelling groups, the dataset manifest and the class model against brute force; all rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagloom.llm import class_model, manifest, spelling
from tagloom.llm.words import WORD
from tagloom.session import run_folder


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


# ---------------------------------------------------------------- spelling

def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_spelling_groups_match_all_pairs(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 7))): rng.choice([1, 3, 3, 4, 6, 7, 20]) for _ in range(400)}
    texts = [f"{w}, 1{w}2" if k % 2 else w.replace("a", "A") for w, n in words.items() for k in range(n)]
    rng.shuffle(texts)
    counts = Counter(x for t in texts for x in re.findall("[A-Za-zÀ-ÿ]+", t.replace("A", "a")))
    counts = {w: n for w, n in counts.items() if n >= 3}
    rows = [(None, 1), ("", 1), ("abcd " * 50, 1), *((t, 1) for t in texts)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "text string, word int")).collect()
    form = {}
    for w, n in counts.items():
        near = [x for x in counts if _one_edit(w, x)]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        form[w] = (best if best and counts[best] >= 2 * n else None, len(near))
    assert {r.word: (r.form, r.n_near) for r in found} == form and len(found) == len(counts)
    for r in found:
        root = r.word
        while form[root][0]:
            root = form[root][0]
        assert (r.root, r.n, r.form_n) == (root, counts[r.word], counts.get(r.form))


def test_spelling_of_an_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_the_spelling_index_is_never_sent_whole(spark, capsys):
    words = spark.createDataFrame([("walter", 9), ("walker", 4)], "word string, n long")
    words.write.mode("overwrite").parquet(path := run_folder(spark, "words"))
    spelling.near_words(spark.read.parquet(path)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_pivots_are_the_cheapest_disjoint_pairs():
    rng = random.Random(1)
    for _ in range(300):
        cost = [rng.randint(1, 9) for _ in range(8)]
        places = sorted(rng.sample(range(8), rng.randint(3, 8)))
        a, b = spelling.pivots(places, cost)
        assert b - a >= 2 and cost[a] + cost[b] == min(cost[x] + cost[y] for x in places for y in places if y - x >= 2)


# ---------------------------------------------------------------- manifest

def _tree(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    paths, under = [[] for _ in leaves], [[k] for k in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(k, min(k + fanout, len(leaves))) for k in range(0, len(leaves), fanout)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    paths[leaf].append(("".join(leaves[j] for j in run if j < k), "".join(leaves[j] for j in run if j > k)))
        leaves, under = [_hash(*[leaves[k] for k in run]) for run in runs], [[x for k in run for x in under[k]] for run in runs]
    return leaves[0], paths


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_matches_plain_trees(spark, fanout):
    sizes = {None: 1, "": 2, "a": 700, "z": 257, "é": 5}
    rows = [(g, k if k % 9 else None, _hash(str(g), str(k % 11 and k)), "own") for g, n in sizes.items() for k in range(n)]
    random.Random(3).shuffle(rows)
    found = manifest.merkle_manifest(spark.createDataFrame(rows, "part string, key int, leaf string, root string"), "leaf", "part", "key", fanout)
    got = Counter((r.item.part, r.item.leaf, r.item.root, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in found.collect())
    groups = {g: sorted((r[1] is not None, r[1] or 0, r[2]) for r in rows if r[0] == g) for g in sizes}
    trees = {g: _tree([x[2] for x in leaves], fanout) for g, leaves in groups.items()}
    root, upper = _tree([trees[g][0] for g in sizes], fanout)
    assert got == Counter((g, leaf[2], "own", trees[g][0], root, tuple(path + above))
                          for g, above in zip(sizes, upper, strict=True) for leaf, path in zip(groups[g], trees[g][1], strict=True))
    folded = found.select((manifest.folded_root(F.col("item.leaf"), F.col("proof")) == F.col("root")).alias("same")).distinct().collect()
    assert [r.same for r in folded] == [True]


def test_manifest_of_an_empty_table(spark):
    assert manifest.merkle_manifest(spark.createDataFrame([], "g string, k int, d string"), "d", "g", "k").count() == 0


def test_row_digest_tells_null_from_text(spark):
    row = spark.createDataFrame([(12, None, "é-")], "a long, b string, c string").select(manifest.row_digest(F.col("a"), F.col("b"), F.col("c")).alias("d")).first()
    assert row.d == _hash("2:12", "-", "3:é-")


# ------------------------------------------------------------- class model

def test_exchange_ends_where_no_single_move_helps():
    def f(x):
        return (x * np.log(np.maximum(x, 1))).sum()

    def likelihood(counts, of):
        member = np.eye(4)[of]
        pairs = member.T @ counts @ member
        return f(pairs) - f(pairs.sum(0)) - f(pairs.sum(1))

    rng = np.random.default_rng(1)
    for _ in range(4):
        counts = rng.integers(0, 30, (13, 13)).astype(float)
        of = class_model.exchange(counts, 3, sweeps=50)
        best = likelihood(counts, of)
        assert of[-1] == 3
        assert all(likelihood(counts, np.where(np.arange(13) == w, c, of)) <= best + 1e-6 for w in range(12) for c in range(3))


def _two_languages() -> list[tuple]:
    rng = random.Random(9)
    words = [[f"{p}{k}" for k in range(60)] for p in "xy"]
    return [(k if k % 50 else None, " ".join(rng.choices(words[k % 2], k=40)), k % 4 > 0, 0.0) for k in range(1600)]


def test_scores_follow_counts_and_learn_context(spark):
    rows = [*_two_languages(), (9001, None, True, 0.0), (902, "", False, 0.0), (903, "Never SEEN x1", False, 0.0), (903, "Never SEEN x1", False, 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, score double")
    found = class_model.score_texts(docs, F.col("learn")).collect()
    tokens = {r[1]: [*re.findall(WORD, (r[1] or "").lower()), None] for r in rows}
    counts = Counter(t for r in rows if r[2] for t in tokens[r[1]])
    total, distinct = sum(counts.values()), len(counts)

    def base(text):
        return sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens[text])

    want = Counter((r[0], r[2], len(tokens[r[1]]), sum(counts[t] > 0 for t in tokens[r[1]]), total, round(base(r[1]), 6)) for r in rows)
    assert Counter((r.doc_id, r.learned, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == want
    held = [r for r in found if not r.learned and r.n_tokens > 5]
    # Knowing the language of the word before makes the next one twice as likely.
    assert sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held) > 0.2


def test_probabilities_after_each_class_sum_to_one():
    counts = np.random.default_rng(2).integers(0, 50, (256, 256)).astype(float)
    counts[:, class_model.CLASSES + 1:class_model.ONCE] = counts[:, class_model.ONCE + class_model.CLASSES + 1:] = 0
    table = 10 ** class_model.transitions(counts)
    assert np.allclose(table[:, :class_model.ONCE].sum(1) + table[:, class_model.UNKNOWN], 1)


@pytest.mark.parametrize("learn", [True, False])
def test_scores_of_few_or_no_texts(spark, learn):
    assert class_model.score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(learn)).count() == 0
    found = class_model.score_texts(spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string"), F.lit(learn)).collect()
    assert len(found) == 2 and all(math.isfinite(r.score) and r.score < 0 for r in found)
