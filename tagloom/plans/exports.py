"""Text extracts for downstream systems and the serving export.

Extracts are headerless, unquoted delimited text with a NULL token, so
that NULL and '' stay apart.  Each extract is written as a catalog table
over a fresh folder (a rerun repoints the name, never rewrites files in
place) and is returned as the files read back, which is what the
receiving system will see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tagloom.sinks import tables
from tagloom.sinks import text as text_sink

PIPE = "|"
CTRL_A = "\u0001"


def text_extract(df: DataFrame, name: str, sep: str) -> DataFrame:
    """Write `df` as `sep`-separated text table `name`; return the lines parsed back."""
    stored = tables.write_table(text_sink.delimited_lines(df, sep), name, fmt="text")
    return text_sink.parse_delimited(stored, df.columns, sep)


# Reference SQL (DuckDB dialect) over the input tables: the ticketed
# orders as the pipe extract reads back (the text 'NULL' reads as NULL).
ORDERS_PIPE_EXTRACT_SQL = """
SELECT nullif(order_id, 'NULL') AS order_id, nullif(user_id, 'NULL') AS user_id,
       nullif(status, 'NULL') AS status, nullif(contact_phone, 'NULL') AS contact_phone,
       nullif(invoice_address, 'NULL') AS invoice_address, strftime(dt, '%Y-%m-%d') AS dt
FROM air_orders WHERE status IN ('5','52','53','71','73','74','75')
"""
