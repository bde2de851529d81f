"""Which names does a text contain?  As an equi-join, not a pair scan.

Testing every (text, name) pair grows with texts x names.  Instead each
text is cut into its substrings of exactly the lengths that names have,
and those pieces are equi-joined to the names.  Work grows with the
total text length, the join hashes on the piece, and a name occurring
several times in one text is counted once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def name_lengths(names: DataFrame, name: str) -> list[int]:
    """Distinct lengths of the non-empty names (a short list, at most the longest name)."""
    rows = (names.where(F.length(name) > 0).select(F.length(name).alias("n"))
                 .distinct().collect())
    return sorted(r["n"] for r in rows)


def _cut(text, n: int):
    return lambda p: F.substr(text, p, F.lit(n))


def text_pieces(texts: DataFrame, text: str, lengths: Sequence[int], out: str = "_piece") -> DataFrame:
    """One row per distinct substring of `text` whose length is in `lengths`."""
    if not lengths:
        return texts.withColumn(out, F.lit(None).cast("string")).where(F.lit(False))
    t = F.col(text)
    per_length = []
    for n in lengths:
        starts = F.when(F.length(t) >= n, F.sequence(F.lit(1), F.length(t) - n + 1)) \
                  .otherwise(F.array().cast("array<int>"))
        per_length.append(F.transform(starts, _cut(t, n)))
    pieces = F.array_distinct(F.flatten(F.array(*per_length)))
    return texts.withColumn(out, F.explode(pieces))


def containment_join(texts: DataFrame, text: str, names: DataFrame, name: str,
                     keys: Sequence[str] = ()) -> DataFrame:
    """Rows of `texts` x `names` (matching on `keys`) where the text contains the name.

    Case-sensitive literal containment; empty names never match.  Each
    (text row, name row) pair appears once however often the name occurs.
    """
    keys = list(keys)
    lengths = name_lengths(names, name)
    pieces = text_pieces(texts, text, lengths)
    # Fresh column names on the names side: both sides often derive from
    # the same input, and shared lineage would make the keys ambiguous.
    others = [c for c in names.columns if c not in keys and c != name]
    right = names.where(F.length(name) > 0).select(
        *[F.col(k).alias(f"_rk{i}") for i, k in enumerate(keys)],
        F.col(name).alias("_rname"), *others)
    cond = [F.col(k) == F.col(f"_rk{i}") for i, k in enumerate(keys)] + [F.col("_piece") == F.col("_rname")]
    joined = pieces.join(right, cond, "inner")
    return (joined.drop(*[f"_rk{i}" for i in range(len(keys))], "_piece")
                  .withColumnRenamed("_rname", name))
