"""Exact top-k search by inner product.

Candidates are spread over shards, and each shard's ball tree is built once and
stored.  A node's ball bounds the inner products below it, so a search opens
nodes in the order of that bound and stops when none can reach the k-th score
it has.  Queries visit the shards in waves, each of about three times as many
shards as all before it.  A wave starts with the k-th score that a query has
from all earlier ones, which skips most nodes.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.session import cut_lineage

#: Vector components in a shard, which bounds the memory of a tree whatever the length of its vectors.
SHARD_VALUES = 1 << 20
#: Queries that one task sends through a tree; a shard with more gets several tasks.
QUERY_BLOCK = 65_536
LEAF_ROWS = 256


class BallTree:
    """Balls around halves of halves of the rows, as arrays; node i has the children 2i + 1 and 2i + 2."""

    def __init__(self, ids: np.ndarray, uids: np.ndarray, vectors: np.ndarray) -> None:
        self.levels = max(0, int(np.ceil(np.log2(max(1, len(ids) / LEAF_ROWS)))))
        order, spans = np.arange(len(ids)), [(0, len(ids))]
        centres, radii = [], []
        for level in range(self.levels + 1):
            below = []
            for a, b in spans[2 ** level - 1:]:
                rows = vectors[order[a:b]]
                centre = rows.mean(axis=0) if b > a else np.zeros(vectors.shape[1])
                centres.append(centre)
                radii.append(np.sqrt(((rows - centre) ** 2).sum(axis=1).max()) if b > a else 0.0)
                if level < self.levels:
                    widest = int(rows.var(axis=0).argmax()) if rows.size else 0
                    if rows.size:
                        order[a:b] = order[a:b][np.argsort(rows[:, widest], kind="stable")]
                    below += [(a, (a + b) // 2), ((a + b) // 2, b)]
            spans += below
        self.spans, self.centres, self.radii = spans, np.array(centres), np.array(radii)
        self.ids, self.uids, self.vectors = ids[order], uids[order], vectors[order]

    def search(self, query: np.ndarray, own: int, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """The k best (scores, ids) of at least `least`, without the row `own`; ties to smaller ids."""
        bounds = self.centres @ query + self.radii * np.sqrt(query @ query)
        bounds += 1e-9 * np.abs(bounds) + 1e-6  # rounding must not hide a tie
        scores, ids = np.empty(0), np.empty(0, np.int64)
        open_nodes = [(-bounds[0], 0)]
        while open_nodes and -open_nodes[0][0] >= least:
            node = heapq.heappop(open_nodes)[1]
            if node < 2 ** self.levels - 1:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(open_nodes, (-bounds[child], child))
                continue
            a, b = self.spans[node]
            found = self.vectors[a:b] @ query
            good = (found >= least) & (self.uids[a:b] != own)
            scores, ids = np.concatenate([scores, found[good]]), np.concatenate([ids, self.ids[a:b][good]])
            best = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[best], ids[best]
            if len(scores) == k:
                least = max(least, scores[-1])
        return scores, ids


def _build(shard: pd.DataFrame) -> pd.DataFrame:
    tree = BallTree(shard["id"].to_numpy(), shard["uid"].to_numpy(), np.stack(shard["vector"]).astype(np.float64))
    return pd.DataFrame({"width": shard["width"][:1], "shard": shard["shard"][:1], "tree": [pickle.dumps(tree)]})


def _search(k: int):
    """Rows come in order of their place, and the tree of a place before its queries."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, planted = None, None
        for batch in batches:
            found = [pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_uid", "query_id", "vec_id", "score")})]
            for row in batch.itertuples(index=False):
                place = (row.width, row.shard, row.block)
                if row.tree is not None:
                    tree, planted = pickle.loads(row.tree), place
                elif place == planted:
                    scores, ids = tree.search(np.asarray(row.vector, np.float64), row.uid, k, row.least)
                    found.append(pd.DataFrame({"query_uid": row.uid, "query_id": row.id, "vec_id": ids, "score": scores.astype(np.int64)}))
            yield pd.concat(found)

    return search


def top_matches(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "vector",
                shard_values: int = SHARD_VALUES, query_block: int = QUERY_BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best other rows by inner product.

    Vectors hold whole numbers, with inner products below 2**53.  Rows without
    an id, without a vector, or with a null in it take no part; vectors are
    compared with those of their own length.  Repeated ids are rows of their
    own: each is a query and a candidate of the others.  An empty table gives
    an empty result.
    """
    usable = F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & ~F.exists(vector_col, lambda x: x.isNull())
    rows = cut_lineage(vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"), F.size(vector_col).alias("width"),
                                                    F.coalesce(is_query, F.lit(False)).alias("asks"), F.monotonically_increasing_id().alias("uid")))
    size = rows.agg(F.coalesce(F.sum(F.greatest("width", F.lit(1))), F.lit(0)).alias("values"), F.count_if("asks").alias("asks")).first()
    shards, blocks = -(-size["values"] // shard_values) or 1, -(-size["asks"] // query_block) or 1
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("uid"), F.lit(shards)))
    trees = cut_lineage(rows.select("width", "shard", "id", "uid", "vector").groupBy("width", "shard").applyInPandas(_build, "width int, shard long, tree binary"))
    queries = rows.where("asks").withColumn("block", F.pmod(F.xxhash64("uid", F.lit(1)), F.lit(blocks)))

    columns = ["width", "shard", "block", "id", "uid", "vector", "least", "tree"]
    planted = trees.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.lit(0).cast("long").alias("id"),
                           F.lit(0).cast("long").alias("uid"), F.lit(None).cast("array<long>").alias("vector"), F.lit(0.0).alias("least")).select(columns)
    order = Window.partitionBy("query_uid").orderBy(F.desc("score"), "vec_id")
    best, least, done = None, F.lit(float("-inf")), 0
    while done < shards:
        upto = min(shards, 4 * done or 1)
        asked = queries.withColumn("least", least)
        if best is not None:
            kth = best.where(F.col("rank") == k).select("query_uid", F.col("score").cast("double").alias("kth"))
            asked = queries.join(kth, F.col("uid") == F.col("query_uid"), "left").withColumn("least", F.coalesce("kth", least))
        asked = (asked.withColumn("step", F.explode(F.sequence(F.lit(done).cast("long"), F.lit(upto - 1).cast("long"))))
                 .withColumns({"shard": F.pmod(F.col("shard") + F.col("step"), F.lit(shards)), "tree": F.lit(None).cast("binary")}).select(columns))
        found = (planted.unionAll(asked).repartition("width", "shard", "block").sortWithinPartitions("width", "shard", "block", F.col("tree").isNull())
                 .mapInPandas(_search(k), "query_uid long, query_id long, vec_id long, score long"))
        if best is not None:
            found = found.unionAll(best.drop("rank"))
        best, done = cut_lineage(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)), upto
    return best.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, sf_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding, on components in steps of 1/64."""
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    finite = ~F.exists("embedding", lambda x: F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    return top_matches(table.where(finite).select("vec_id", steps.alias("vector")), F.col("vec_id") % 20 == 0)
