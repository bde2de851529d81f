"""Operators on small rows built here, including odd ones, checked against
brute-force Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagloom.functions.columns import coerce, mentions
from tagloom.operators import trips
from tagloom.operators.containment import containment_join
from tagloom.plans import lookups
from tagloom.sources.text_files import drop_trailing_empty

LINES = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("value", T.StringType())])


def lines(spark, values):
    return spark.createDataFrame(list(enumerate(values)), LINES)


def test_region_code_lines_keep_empty_cities_and_report_the_rest(spark):
    raw = ["\ufeff110000|北省|", "110100|北省|北城\r", "110101\t北省|北城", " 110102|北省|西城",
           "110103|北省|东城|多余", "", "110100|北省|北城\r\r", "110104|北|省|"]
    df = lines(spark, raw)
    rows = sorted(tuple(r) for r in lookups.region_codes(df).collect())
    assert rows == [(0, "110000", "北省", ""), (1, "110100", "北省", "北城"),
                    (3, " 110102", "北省", "西城"), (6, "110100", "北省", "北城\r")]
    rejects = {r["line_id"]: r["fields"] for r in lookups.region_code_rejects(df).collect()}
    assert rejects == {2: 2, 4: 4, 5: 1, 7: 4}


def test_typed_region_codes_take_fallbacks(spark):
    df = lines(spark, ["110000|北省|", " 110102|北省|西城", "11a|省|城"])
    got = sorted((r["code"], r["city"]) for r in lookups.region_codes_typed(df).collect())
    assert got == [(-111111111, "城"), (-111111111, "西城"), (110000, "")]


def test_coerce_is_strict_where_spark_casts_are_lenient(spark):
    df = spark.createDataFrame([(" 1",), ("yes",), ("2026-02-30 10:00:00",), ("7",), (None,)], ["t"])
    got = df.select(coerce("t", "int").alias("i"), coerce("t", "boolean").alias("b"),
                    coerce("t", "timestamp").alias("ts"), coerce("t", "string").alias("s")).collect()
    assert [r["i"] for r in got] == [-111111111, -111111111, -111111111, 7, -111111111]
    assert [r["b"] for r in got] == [False] * 5
    assert all(r["ts"] == dt.datetime(1976, 7, 1, 7, 55, 14) for r in got)
    assert [r["s"] for r in got] == [" 1", "yes", "2026-02-30 10:00:00", "7", ""]


def test_travel_count_buckets_and_rejects(spark):
    raw = ["u1\t0", "u2\t4", "u3\t5", "u4\t29", "u5\t30", "u6\t99", "u7\t100", "u8\t-3",
           "u9\t000007", "u10\t123456789012345678901234567890", "u11\t12a", "u12\t 5", "u13\t",
           "u14", "u15\t1\t2", "", "u16\t5\r"]
    df = lines(spark, raw)
    hist = {r["bucket"]: r["count"] for r in lookups.travel_count_histogram(df).collect()}
    assert hist == {"0~5": 3, "5~10": 2, "25~30": 1, "30~40": 1, "90~100": 1, "gt100": 2}
    rejected = sorted(r["line_id"] for r in lookups.travel_count_rejects(df).collect())
    assert rejected == [10, 11, 12, 13, 14, 15, 16]
    assert sum(hist.values()) + len(rejected) == len(raw)


def test_visit_dump_lines_parse_with_fallbacks(spark):
    raw = ["[u1,北城,2026-05-07 22:01:06,0]", "[u2,null,2026-05-07T22:01:06,1]",
           "[u3,西城,2026-05-07 25:00:00,x]", "u4,东城,2026-05-07 22:01:06.5,1]",
           "[u5,南,城,2026-05-07 22:01:06,1]", "[u6,,,]", "[u7,]", "[]", "[u8,城,2026-02-30 10:00:00,+2]"]
    got = [tuple(r) for r in lookups.parse_visit_dump(lines(spark, raw)).collect()]
    fb = dt.datetime(1976, 7, 1, 5, 56, 20)
    assert sorted(got, key=str) == sorted([
        ("u1", "北城", dt.datetime(2026, 5, 7, 22, 1, 6), 0),
        ("u2", "null", fb, 1),
        ("u3", "西城", fb, -1),
        ("4", "东城", dt.datetime(2026, 5, 7, 22, 1, 6, 500000), 1),
        ("u5", "南", fb, -1),
        ("u8", "城", fb, 2),
    ], key=str)


def test_drop_trailing_empty(spark):
    df = spark.createDataFrame([(["a", "", ""],), (["", ""],), (["a", "", "b"],), ([],)],
                               "f array<string>")
    got = [r[0] for r in df.select(drop_trailing_empty(F.col("f"))).collect()]
    assert got == [["a"], [], ["a", "", "b"], []]


def test_airport_rows_skip_headers_and_codeless_rows(spark):
    rows = [(0, 0, ["国家", "城市", "机场", "三字码"]), (0, 1, ["澳", "悉城", "悉城机场", "SYX"]),
            (1, 1, ["欧", "巴城", None, " cdg"]), (1, 2, ["欧", "无码城"]), (3, 1, ["日", None, "x", "NRX"]),
            (4, 5, [None, None, None, None]), (9, 1, ["?", "?", "?", "ZZZ"]), (2, 1, ["澳", "悉城", "悉城机场", "SYX"])]
    df = spark.createDataFrame(rows, "sheet int, row_index int, cells array<string>")
    got = sorted(tuple(r) for r in lookups.airport_areas(df).collect())
    assert got == sorted([("SYX", "悉城", "澳", "澳新"), (" cdg", "巴城", "欧", "欧美"),
                          ("NRX", "", "日", "日韩"), ("SYX", "悉城", "澳", "东南亚")])
    skipped = sorted((r["sheet"], r["row_index"]) for r in lookups.airport_skipped(df).collect())
    assert skipped == [(0, 0), (1, 2), (4, 5), (9, 1)]


def test_containment_join_matches_brute_force(spark):
    rnd = random.Random(7)
    alphabet = "北南东西城山河"
    texts = [(i, "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12)))) for i in range(60)]
    names = [(k, "".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 3)))) for k in range(25)]
    names.append((99, ""))
    t = spark.createDataFrame(texts, "tid int, text string")
    n = spark.createDataFrame(names, "nid int, name string")
    got = sorted((r["tid"], r["nid"]) for r in containment_join(t, "text", n, "name").collect())
    want = sorted((i, k) for i, text in texts for k, name in names if name and name in text)
    assert got == want


def test_mentions_ignores_empty_and_null_names(spark):
    df = spark.createDataFrame([("北城大厦", "北城"), ("北城", ""), ("北城", None), (None, "北")], "t string, n string")
    assert [r[0] for r in df.select(mentions("t", "n")).collect()] == [True, False, False, False]


def _brute_collapse(rows):
    out = []
    by_user = {}
    for r in rows:
        by_user.setdefault(r[0], []).append(r)
    for user, items in by_user.items():
        items.sort(key=lambda r: (r[2], (r[1] is not None, r[1] or "")))
        prev = object()
        for i, r in enumerate(items):
            if i == 0 or r[1] != prev:
                out.append(r)
            prev = r[1]
    return sorted(out, key=str)


def test_collapse_repeats_matches_brute_force(spark):
    rnd = random.Random(11)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for _ in range(600):
        user = rnd.choice(["a", "b", "c", "heavy", "heavy", "heavy"])
        city = rnd.choice(["北", "南", "", None, "北"])
        when = base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 3))
        rows.append((user, city, when))
    rows += rows[:40]  # repeated rows
    df = spark.createDataFrame(rows, "user_id string, city string, event_time timestamp_ntz")
    got = sorted((tuple(r) for r in trips.collapse_repeats(df).select("user_id", "city", "event_time").collect()),
                 key=str)
    assert got == _brute_collapse(rows)


def test_visits_are_found_without_a_join(spark, capsys):
    df = spark.createDataFrame([("a", "北", dt.datetime(2026, 1, 1), 7)], "user_id string, city string, event_time timestamp_ntz, n int")
    visits = trips.collapse_repeats(df)
    visits.explain()
    assert "Join" not in capsys.readouterr().out and visits.columns == df.columns


def test_trip_flags_match_brute_force(spark):
    rnd = random.Random(5)
    base = dt.datetime(2026, 3, 1)
    cities = ["北", "南", "东", ""]
    tickets = [(rnd.choice("ab"), base + dt.timedelta(hours=rnd.randint(0, 200)), rnd.choice(cities),
                rnd.choice(cities)) for _ in range(30)]
    pings = [(rnd.choice("abc"), rnd.choice(cities + [None]), base + dt.timedelta(minutes=rnd.randint(0, 12000)))
             for _ in range(400)]
    tk = spark.createDataFrame(tickets, "user_id string, dep_time timestamp_ntz, dep_city string, arr_city string")
    pg = spark.createDataFrame(pings, "user_id string, city string, event_time timestamp_ntz")
    got = sorted((tuple(r) for r in trips.flag_trip_pings(pg, tk).select(
        "user_id", "city", "event_time", "flag").collect()), key=str)

    def explained(u, c, t):
        return any(tu == u and c is not None and c != "" and (
            (dc == c and t < td + dt.timedelta(hours=1)) or (ac == c and t > td))
            for tu, td, dc, ac in tickets)
    want = sorted(((u, c, t, int(explained(u, c, t))) for u, c, t in pings), key=str)
    assert got == want


def test_last_region_mentioned_takes_latest_line(spark):
    codes = spark.createDataFrame(
        [Row(line_id=1, code="1", province="省", city="北城"), Row(line_id=2, code="2", province="省", city="城"),
         Row(line_id=3, code="3", province="省", city=""), Row(line_id=4, code="4", province="省", city="北城")])
    texts = spark.createDataFrame([("o1", "北城大街"), ("o2", "南城"), ("o3", "无"), ("o4", "")],
                                  "order_id string, invoice_address string")
    got = {r["order_id"]: r["region"] for r in
           lookups.last_region_mentioned(texts, "order_id", "invoice_address", codes).collect()}
    assert got == {"o1": "北城", "o2": "城", "o3": None, "o4": None}


def test_sql_over_views_binds_typed_parameters(spark):
    from tagloom.sources.tables import sql_over_views
    orders = spark.createDataFrame([("o1", dt.date(2026, 1, 1)), ("o2", dt.date(2026, 2, 1))], "order_id string, dt date")
    got = sql_over_views(spark, "SELECT order_id FROM o WHERE dt >= :since", {"o": orders},
                         {"since": dt.date(2026, 1, 15)})
    assert [r[0] for r in got.collect()] == ["o2"]
    assert not spark.catalog.tableExists("o")


def test_read_delimited_reports_wrong_field_counts(spark, scratch):
    from tagloom.sources.text_files import read_delimited
    path = f"{scratch}/codes.txt"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("1|a|\n2|b|c\n3|d\n\n4|e|f|g\n")
    rows, rejects = read_delimited(spark, path, "|", ["code", "province", "city"])
    assert sorted((r["code"], r["city"]) for r in rows.collect()) == [("1", ""), ("2", "c")]
    assert sorted(r["fields"] for r in rejects.collect()) == [1, 2, 4]


def test_filtered_share_and_histogram(spark):
    from tagloom.operators.relational import bucket_histogram, exclude_matched, filtered_share
    df = spark.createDataFrame([("u", "A", True), ("u", "A", False), ("u", "B", False), ("u", "C", True)],
                               "user_id string, city string, ok boolean")
    shares = {r["city"]: r["share"] for r in filtered_share(df, "user_id", "city", F.col("ok")).collect()}
    assert shares == {"A": 0.25, "C": 0.25}
    nums = spark.createDataFrame([(-1,), (4,), (5,), (30,), (99,), (100,)], "n int")
    from tagloom.config import HISTOGRAM_EDGES, HISTOGRAM_LABELS
    hist = {r["bucket"]: r["count"] for r in bucket_histogram(nums, "n", HISTOGRAM_EDGES, HISTOGRAM_LABELS).collect()}
    assert hist == {"0~5": 2, "5~10": 1, "30~40": 1, "90~100": 1, "gt100": 1}
    left = exclude_matched(df, df.where("ok"), ["user_id", "city"])
    assert sorted(r["city"] for r in left.collect()) == ["B"]


def test_missing_text_becomes_null(spark):
    from tagloom.sinks.publish import missing_text_to_null
    df = spark.createDataFrame([("NULL", "", 1), ("a", "NULL", 2)], "x string, y string, n int")
    assert [tuple(r) for r in missing_text_to_null(df).collect()] == [(None, "", 1), ("a", None, 2)]


def test_visit_dump_round_trip(spark):
    from tagloom.sinks.text import row_dump_lines
    rows = [("u1", "北城", dt.datetime(2026, 5, 7, 22, 1, 6), 0), ("u2", None, dt.datetime(2026, 5, 8, 1, 2, 3), 1),
            ("u3", "", dt.datetime(2026, 5, 9), 1)]
    visits = spark.createDataFrame(rows, "user_id string, city string, event_time timestamp_ntz, flag int")
    dumped = row_dump_lines(visits).withColumn("line_id", F.monotonically_increasing_id())
    back = sorted((tuple(r) for r in lookups.parse_visit_dump(dumped).collect()), key=str)
    assert back == sorted([("u1", "北城", rows[0][2], 0), ("u2", "null", rows[1][2], 1),
                           ("u3", "", rows[2][2], 1)], key=str)


def test_wall_clock_literals_ignore_time_zones(spark):
    from tagloom.functions.columns import wall_clock
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        got = spark.range(1).select(wall_clock(dt.datetime(1976, 7, 1, 5, 56, 20)).alias("t"),
                                    wall_clock(dt.date(2025, 11, 29)).alias("d")).first()
        assert got["t"] == dt.datetime(1976, 7, 1, 5, 56, 20)
        assert got["d"] == dt.datetime(2025, 11, 29)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
