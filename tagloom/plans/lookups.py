"""Loading lookup tables and text extracts, with their quarantines.

Every loader takes (line_id, value) lines or workbook rows and returns
typed rows plus a report of what it refused, so bad input is visible
instead of silently lost.  The lookups are small and fixed in size; the
jobs that apply them (ID-card regions, invoice regions, abroad legs)
run over the large tables and broadcast a lookup only after checking
its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.config import (
    AIRPORT_SHEET_AREAS,
    DUMP_FLAG_FALLBACK,
    DUMP_TIME_FALLBACK,
    HISTOGRAM_EDGES,
    HISTOGRAM_LABELS,
)
from tagloom.functions.columns import bucketize, coerce_columns, wall_clock
from tagloom.operators.containment import name_lengths, text_pieces
from tagloom.sources.text_files import delimited, drop_trailing_empty, split_fields

# ------------------------------------------------------------ region codes

REGION_FIELDS = ["code", "province", "city"]


def region_code_parse(lines: DataFrame) -> DataFrame:
    """(line_id, value, fields, code, province, city) for every line.

    Cleaning drops one leading byte-order mark and one trailing carriage
    return; the split on '|' keeps empty trailing fields, so a province
    line `code|province|` has three fields and an empty city.
    """
    return delimited(lines, "|", REGION_FIELDS)


def region_codes(lines: DataFrame) -> DataFrame:
    """(line_id, code, province, city) of the lines with exactly three fields."""
    return region_code_parse(lines).where(F.col("fields") == 3).select("line_id", *REGION_FIELDS)


def region_code_rejects(lines: DataFrame) -> DataFrame:
    """(line_id, value, fields): every line whose field count is not three."""
    return region_code_parse(lines).where(F.col("fields") != 3).select("line_id", "value", "fields")


REGION_TYPES = {"code": "bigint", "province": "string", "city": "string"}


def region_codes_typed(lines: DataFrame) -> DataFrame:
    """Region codes through the typed coercion: code as bigint, names as text.

    A code that is not a plain integer (a leading space, a stray
    character) takes the bigint fallback instead of failing the load; a
    NULL name becomes ''.
    """
    return coerce_columns(region_codes(lines), REGION_TYPES)


def first_per_code(codes: DataFrame) -> DataFrame:
    """One (code, province, city) per code: the row of the earliest line."""
    return codes.groupBy("code").agg(
        F.min_by(F.struct("province", "city"), "line_id").alias("_first")).select(
        "code", "_first.province", "_first.city")


def id_card_region(users: DataFrame, codes: DataFrame) -> DataFrame:
    """Birth region of each user from the first six characters of the ID card.

    Users whose id_card has fewer than six characters (or none) give no
    row; a code without a region row gives NULL province and city.  The
    code table is small (one row per region), checked, and broadcast.
    """
    lookup = first_per_code(codes)
    u = (users.where(F.length("id_card") >= 6)
              .select("user_id", F.substring("id_card", 1, 6).alias("code"), "born_city"))
    return u.join(lookup, "code", "left").select("user_id", "code", "province", "city", "born_city")


def last_region_mentioned(texts: DataFrame, key: str, text: str, codes: DataFrame,
                          out: str = "region") -> DataFrame:
    """For each text, the last region name (in line order) that it contains.

    Names are the non-empty city fields of the region rows, repeats kept.
    Each text is cut into its substrings of the names' lengths, which are
    equi-joined to the broadcast names; one aggregation per key keeps the
    name of the latest line.  Texts with no match get NULL.
    """
    names = codes.where(F.length("city") > 0).select(F.col("city").alias("_name"), "line_id")
    lengths = name_lengths(names, "_name")
    pieces = text_pieces(texts.select(key, text), text, lengths, out="_piece")
    hits = pieces.join(names, F.col("_piece") == F.col("_name"), "inner")
    best = hits.groupBy(key).agg(F.max_by("_name", "line_id").alias(out))
    return texts.select(key, text).join(best, key, "left")


# ------------------------------------------------------------ airport areas

AIRPORT_COLUMNS = ["code", "city", "country", "area"]


def _sheet_area():
    labels = F.array(*[F.lit(a) for a in AIRPORT_SHEET_AREAS])
    return F.when((F.col("sheet") >= 0) & (F.col("sheet") < len(AIRPORT_SHEET_AREAS)),
                  F.get(labels, F.col("sheet")))


def _cell(i: int):
    return F.coalesce(F.get(F.col("cells"), i), F.lit(""))


def airport_rows(sheet_rows: DataFrame) -> DataFrame:
    """Every workbook row with its picked cells, area and a skip reason (NULL if kept)."""
    picked = sheet_rows.select(
        "sheet", "row_index", "cells",
        _cell(3).alias("code"), _cell(1).alias("city"), _cell(0).alias("country"),
        _sheet_area().alias("area"))
    reason = (F.when(F.col("row_index") == 0, F.lit("header"))
               .when(F.col("area").isNull(), F.lit("unknown sheet"))
               .when(F.col("code") == "", F.lit("no code")))
    return picked.withColumn("skip_reason", reason)


def airport_areas(sheet_rows: DataFrame) -> DataFrame:
    """(code, city, country, area): one row per non-header row that has a code.

    Text is kept as stored (no trimming or recasing); an airport listed on
    two sheets gives two rows.
    """
    return airport_rows(sheet_rows).where(F.col("skip_reason").isNull()).select(*AIRPORT_COLUMNS)


def airport_skipped(sheet_rows: DataFrame) -> DataFrame:
    """(sheet, row_index, cells, skip_reason) of the rows the loader leaves out."""
    return airport_rows(sheet_rows).where(F.col("skip_reason").isNotNull()).select(
        "sheet", "row_index", "cells", "skip_reason")


# ------------------------------------------------------- travel-count file

_COUNT_PATTERN = r"^-?[0-9]+\z"


def travel_count_parse(lines: DataFrame) -> DataFrame:
    """(line_id, value, user_id, count_text, ok) for every line of the file.

    A line is well-formed when it splits on tab into exactly two fields
    and the second is an optional '-' and ASCII digits, nothing else.
    """
    parts = split_fields("value", "\t")
    return lines.select(
        "line_id", "value",
        F.get(parts, 0).alias("user_id"), F.get(parts, 1).alias("count_text"),
        ((F.size(parts) == 2) & F.coalesce(F.get(parts, 1).rlike(_COUNT_PATTERN), F.lit(False)))
        .alias("ok"))


def count_bucket(count_text) -> F.Column:
    """Histogram label of a well-formed count, exact for counts of any length.

    Negative counts fall in the first bucket; a count with more than
    three significant digits is at least 1000 and falls in the last.
    """
    t = F.col(count_text) if isinstance(count_text, str) else count_text
    digits = F.regexp_replace(F.regexp_replace(t, "^-", ""), "^0+", "")
    small = bucketize(F.when(digits == "", F.lit(0)).otherwise(digits.cast("int")),
                      HISTOGRAM_EDGES, HISTOGRAM_LABELS)
    return (F.when(t.startswith("-"), F.lit(HISTOGRAM_LABELS[0]))
             .when(F.length(digits) > 3, F.lit(HISTOGRAM_LABELS[-1]))
             .otherwise(small))


def travel_count_histogram(lines: DataFrame) -> DataFrame:
    """(bucket, count): well-formed lines per non-empty bucket."""
    ok = travel_count_parse(lines).where("ok")
    return ok.groupBy(count_bucket("count_text").alias("bucket")).agg(
        F.count(F.lit(1)).alias("count"))


def travel_count_rejects(lines: DataFrame) -> DataFrame:
    """(line_id, value) of the lines the histogram leaves out."""
    return travel_count_parse(lines).where(~F.col("ok")).select("line_id", "value")


# -------------------------------------------------------- visit-dump file

_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"
_INT_PATTERN = r"^[+-]?[0-9]+\z"


def parse_visit_dump(lines: DataFrame) -> DataFrame:
    """(user_id, city, event_time, flag) from `[user,city,time,flag]` lines.

    The first and last characters are dropped, the rest split on ',' with
    trailing empty fields removed; lines left with fewer than two fields
    give no row.  A time that is not `yyyy-MM-dd HH:mm:ss[.fraction]`
    with valid calendar values, or is missing, takes the dump's time
    fallback; a flag that is not a whole int takes the flag fallback.
    """
    inner = F.expr("substring(value, 2, length(value) - 2)")
    fields = drop_trailing_empty(split_fields(inner, ","))
    f = lines.select(fields.alias("_f")).where(F.size("_f") >= 2)
    time_text = F.get(F.col("_f"), 2)
    flag_text = F.get(F.col("_f"), 3)
    event_time = F.when(time_text.rlike(_TIME_PATTERN), time_text.try_cast("timestamp_ntz"))
    flag = F.when(flag_text.rlike(_INT_PATTERN), flag_text.try_cast("int"))
    return f.select(
        F.get(F.col("_f"), 0).alias("user_id"),
        F.get(F.col("_f"), 1).alias("city"),
        F.coalesce(event_time, wall_clock(DUMP_TIME_FALLBACK)).alias("event_time"),
        F.coalesce(flag, F.lit(DUMP_FLAG_FALLBACK)).cast("int").alias("flag"))



# Reference SQL (DuckDB dialect) over the input tables registered as views
# under their own names, stating the loaders' results for tests.
_REGION_PARSED = """
SELECT line_id, value, string_split(
         regexp_replace(regexp_replace(value, '^' || chr(65279), ''), chr(13) || '$', ''), '|') AS f
FROM region_code_lines"""

REGION_CODE_LOAD_SQL = f"""
SELECT f[1] AS code, f[2] AS province, f[3] AS city FROM ({_REGION_PARSED}) WHERE len(f) = 3
"""

REGION_CODE_REJECTS_SQL = f"""
SELECT line_id, value, CAST(len(f) AS INTEGER) AS fields FROM ({_REGION_PARSED}) WHERE len(f) <> 3
"""

_REGION_ROWS = f"SELECT line_id, f[1] AS code, f[2] AS province, f[3] AS city FROM ({_REGION_PARSED}) WHERE len(f) = 3"

ID_CARD_REGION_CITY_SQL = f"""
WITH r AS ({_REGION_ROWS}),
first AS (SELECT code, arg_min(province, line_id) AS province, arg_min(city, line_id) AS city
          FROM r GROUP BY code)
SELECT u.user_id, substr(u.id_card, 1, 6) AS code, first.province, first.city, u.born_city
FROM user_info u LEFT JOIN first ON first.code = substr(u.id_card, 1, 6)
WHERE length(u.id_card) >= 6
"""

MATCH_INVOICE_REGION_SQL = f"""
WITH names AS (SELECT line_id, city FROM ({_REGION_ROWS}) WHERE city <> '')
SELECT o.order_id, o.invoice_address,
       (SELECT arg_max(n.city, n.line_id) FROM names n WHERE contains(o.invoice_address, n.city)) AS region
FROM air_orders o WHERE o.invoice_address IS NOT NULL
"""

AIRPORT_AREA_LOAD_SQL = """
SELECT coalesce(cells[4], '') AS code, coalesce(cells[2], '') AS city, coalesce(cells[1], '') AS country,
       ['澳新', '欧美', '东南亚', '日韩', '中东'][sheet + 1] AS area
FROM airport_sheet_rows
WHERE row_index <> 0 AND sheet BETWEEN 0 AND 4 AND coalesce(cells[4], '') <> ''
"""

_TRAVEL_PARSED = "SELECT line_id, value, string_split(value, chr(9)) AS f FROM travel_count_lines"
_TRAVEL_OK = "len(f) = 2 AND regexp_full_match(f[2], '-?[0-9]+')"

TRAVEL_COUNT_DISTRIBUTION_SQL = f"""
WITH ok AS (SELECT f[2] AS c, ltrim(ltrim(f[2], '-'), '0') AS d FROM ({_TRAVEL_PARSED}) WHERE {_TRAVEL_OK}),
b AS (SELECT CASE WHEN c LIKE '-%' THEN '0~5' WHEN length(d) > 3 THEN 'gt100' ELSE (
        SELECT CASE WHEN n < 5 THEN '0~5' WHEN n < 10 THEN '5~10' WHEN n < 15 THEN '10~15'
                    WHEN n < 20 THEN '15~20' WHEN n < 25 THEN '20~25' WHEN n < 30 THEN '25~30'
                    WHEN n < 40 THEN '30~40' WHEN n < 50 THEN '40~50' WHEN n < 60 THEN '50~60'
                    WHEN n < 70 THEN '60~70' WHEN n < 80 THEN '70~80' WHEN n < 90 THEN '80~90'
                    WHEN n < 100 THEN '90~100' ELSE 'gt100' END
        FROM (SELECT CAST(CASE WHEN d = '' THEN '0' ELSE d END AS INTEGER) AS n)) END AS bucket
      FROM ok)
SELECT bucket, count(*) AS count FROM b GROUP BY bucket
"""

TRAVEL_COUNT_REJECTS_SQL = f"""
SELECT line_id, value FROM ({_TRAVEL_PARSED}) WHERE NOT coalesce({_TRAVEL_OK}, false)
"""

VISIT_DUMP_PARSE_SQL = """
WITH s AS (SELECT string_split(regexp_replace(value[2:length(value) - 1], ',+$', ''), ',') AS f
           FROM visit_dump_lines)
SELECT f[1] AS user_id, f[2] AS city,
       coalesce(CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?')
                     THEN try_cast(f[3] AS TIMESTAMP) END, TIMESTAMP '1976-07-01 05:56:20') AS event_time,
       coalesce(CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN try_cast(f[4] AS INTEGER) END, -1) AS flag
FROM s WHERE len(f) >= 2
"""

AIRPORT_AREA_SKIPPED_SQL = """
SELECT sheet, row_index, cells,
       CASE WHEN row_index = 0 THEN 'header' WHEN sheet NOT BETWEEN 0 AND 4 THEN 'unknown sheet'
            ELSE 'no code' END AS skip_reason
FROM airport_sheet_rows
WHERE row_index = 0 OR sheet NOT BETWEEN 0 AND 4 OR coalesce(cells[4], '') = ''
"""
