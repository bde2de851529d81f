"""Distinct texts of a document table, keyed by their content.

Equal texts get equal answers from every operator that looks at text alone,
so such operators work on one row per distinct text and hand the answer back
to all documents that hold it.  The key comes from the text, which keeps it
the same when a lost task runs again, with repeated or missing document ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.session import run_folder


def text_key(text: Column | str) -> Column:
    """16 bytes that name a text; a null text counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def store_distinct_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Write (text_key, text, copies), a row per distinct text, and read it back.

    The table is bucketed by key, so that joins on the key never move the
    texts again.  Copies are counted before the shuffle, which keeps a text
    that a large share of the documents repeats from filling one task.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"distinct_texts_{uuid.uuid4().hex[:12]}"
    text = F.coalesce(F.col(text_col), F.lit(""))
    (docs.select(text_key(text_col).alias("text_key"), text.alias("text"))
     .groupBy("text_key").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
     .write.bucketBy(buckets, "text_key").option("path", run_folder(spark, "texts")).saveAsTable(name))
    return spark.table(name)
