"""Edge cases of the operators on small rows built here.

All names, ids and dates below are made up for the tests.
"""

import collections
import datetime as dt
import random

from pyspark.sql import functions as F

from carepath.operators.filters import (
    exclude_names,
    exclude_values,
    keep_flag,
    not_equal,
    not_expired,
    open_or_recent,
    within_lookback,
)
from carepath.operators.joins import (
    attach_span,
    decode,
    drop_fully_scheduled,
    join_first_line,
    keep_unscheduled,
    semi_join,
)
from carepath.operators.ranking import covered_points, first_per_group, latest_per_key, number_within

AS_OF = dt.date(2025, 6, 30)
TS = "id long, ts timestamp_ntz"


def ids(df, col="id"):
    return sorted(r[col] for r in df.collect())


def test_lookback_includes_first_day_and_has_no_upper_bound(spark):
    rows = [
        (1, dt.datetime(2024, 6, 30, 0, 0, 0)),
        (2, dt.datetime(2024, 6, 29, 23, 59, 59, 999999)),
        (3, dt.datetime(2026, 1, 1)),
        (4, None),
    ]
    df = spark.createDataFrame(rows, TS)
    assert ids(within_lookback(df, "ts", AS_OF, 365)) == [1, 3]
    assert ids(within_lookback(df, "ts", AS_OF, 366)) == [1, 2, 3]


def test_expiry_boundary_and_null(spark):
    rows = [
        (1, dt.datetime(2025, 6, 30)),
        (2, dt.datetime(2025, 6, 29, 23, 59, 59, 999999)),
        (3, None),
    ]
    df = spark.createDataFrame(rows, TS)
    assert ids(not_expired(df, "ts", AS_OF)) == [1, 3]


def test_open_or_recent(spark):
    rows = [(1, dt.datetime(2024, 6, 30, 12)), (2, dt.datetime(2024, 6, 29, 23)), (3, None)]
    df = spark.createDataFrame(rows, TS)
    assert ids(open_or_recent(df, "ts", AS_OF, 365)) == [1, 3]


def test_name_exclusion_ignores_case_and_trailing_blanks_only(spark):
    names = ["Called 1x", "CALLED 1X ", "do not schedule", "Called  2x", "Appointment Canceled", " Called 1x", None]
    df = spark.createDataFrame(list(enumerate(names)), "id long, name string")
    kept = exclude_names(df, "name", ["Called 1x", "Do Not Schedule"])
    assert ids(kept) == [3, 4, 5]
    assert ids(exclude_names(df, "name", [])) == list(range(7))


def test_code_exclusion_is_exact_text_and_null_drops(spark):
    df = spark.createDataFrame(
        [(1, "1"), (2, " 5"), (3, "05"), (4, "E"), (5, None), (6, "10"), (7, "1 ")], "id long, c string"
    )
    assert ids(exclude_values(df, "c", ["1", "10"])) == [2, 3, 4, 7]
    assert ids(exclude_values(df, "c", [])) == [1, 2, 3, 4, 5, 6, 7]


def test_not_equal_drops_null(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, None)], "id long, s int")
    assert ids(not_equal(df, "s", 2)) == [1]


def test_primary_flag(spark):
    flags = ["Y", "y", "Y ", "N", "n", " Y", None, "Y\t"]
    df = spark.createDataFrame(list(enumerate(flags)), "id long, f string")
    assert ids(keep_flag(df, "f", "Y")) == [0, 1, 2]


def test_decode_keeps_unknown_and_null_codes(spark):
    df = spark.createDataFrame([(1, 10), (2, 99), (3, None)], "id long, c int")
    codes = spark.createDataFrame([(10, "Ten ")], "code int, name string")
    got = {r.id: r.label for r in decode(df, codes, "c", "label").collect()}
    assert got == {1: "Ten ", 2: None, 3: None}


def test_first_line_filters_child_before_joining(spark):
    parents = spark.createDataFrame([(1,), (2,), (3,)], "rid long")
    child = spark.createDataFrame(
        [(1, 1, 100), (1, 1, 101), (2, 2, 200), (3, 1, None)], "rid long, line int, cvg long"
    )
    got = collections.Counter(tuple(r) for r in join_first_line(parents, child, "rid", ["cvg"]).collect())
    assert got == collections.Counter([(1, 100), (1, 101), (2, None), (3, None)])


def test_semi_join_keeps_each_row_once_and_ignores_null(spark):
    left = spark.createDataFrame([(1, 5), (2, 5), (3, None), (4, 6)], "id long, k long")
    right = spark.createDataFrame([(5,), (5,), (None,)], "k long")
    assert ids(semi_join(left, right, "k", "k")) == [1, 2]
    assert ids(semi_join(left, right, "k", "k", distinct_keys=True)) == [1, 2]


def _appointments(spark):
    # referral 1: none; 2: one undated; 3: dated and undated; 4: all dated
    return spark.createDataFrame(
        [
            (2, 20, None),
            (3, 30, dt.datetime(2025, 7, 1)),
            (3, 31, None),
            (3, 31, None),
            (4, 40, dt.datetime(2025, 7, 2)),
        ],
        "rid long, appt long, d timestamp_ntz",
    )


def test_keep_unscheduled_is_not_an_anti_join(spark):
    left = spark.createDataFrame([(1,), (2,), (3,), (4,)], "rid long")
    got = collections.Counter(
        (r.rid, r.appt) for r in keep_unscheduled(left, _appointments(spark), "rid", "d").collect()
    )
    assert got == collections.Counter([(1, None), (2, 20), (3, 31), (3, 31)])
    naive = left.join(_appointments(spark), "rid", "left").filter(F.col("d").isNull())
    assert got == collections.Counter((r.rid, r.appt) for r in naive.collect())


def test_drop_fully_scheduled_keeps_same_keys(spark):
    left = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "rid long")
    kept = drop_fully_scheduled(left, _appointments(spark), "rid", "d")
    assert sorted(r.rid for r in kept.collect() if r.rid is not None) == [1, 2, 3]


def test_attach_span_range_and_null_start(spark):
    left = spark.createDataFrame(
        [(1, 7, dt.datetime(2025, 1, 10)), (2, 8, dt.datetime(2025, 1, 10)), (3, 9, dt.datetime(2025, 1, 10))],
        "id long, cvg long, at timestamp_ntz",
    )
    spans = spark.createDataFrame(
        [
            (7, dt.datetime(2025, 1, 10), None),
            (8, None, None),
            (9, dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 9, 23, 59)),
        ],
        "vcvg long, start timestamp_ntz, stop timestamp_ntz",
    )
    got = {r.id: r.vcvg for r in attach_span(left, spans, [("cvg", "vcvg")], "at", "start", "stop").collect()}
    assert got == {1: 7, 2: None, 3: None}


def test_latest_per_key_ranks_null_dates_lowest(spark):
    rows = [
        (1, dt.datetime(2024, 1, 1), "A"),
        (1, None, "B"),
        (1, dt.datetime(2030, 1, 1), "C"),
        (2, None, "D"),
        (2, None, "E"),
    ]
    df = spark.createDataFrame(rows, "k long, d timestamp_ntz, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["d"]).collect()}
    assert got[1] == "C" and got[2] in {"D", "E"}
    assert latest_per_key(df, ["k"], ["d"]).collect() == latest_per_key(df, ["k"], ["d"]).collect()


def test_number_within_laws_with_hot_group_and_copies(spark):
    random.seed(7)
    rows = []
    for i in range(2000):
        group = "hot" if i % 4 else f"g{i % 13}"
        rows.append((group, random.choice([None, 1, 2, 3]), random.choice([None, "a", "b"])))
    rows += [("hot", 2, "copy")] * 3000 + [(None, None, None)] * 3
    df = spark.createDataFrame(rows, "g string, d int, t string")
    out = number_within(df, ["g"], ["d"]).collect()
    assert collections.Counter((r.g, r.d, r.t) for r in out) == collections.Counter(rows)
    groups = collections.defaultdict(list)
    for r in out:
        groups[r.g].append(r)
    for members in groups.values():
        members.sort(key=lambda r: r.rn)
        assert [r.rn for r in members] == list(range(1, len(members) + 1))
        order = [(r.d is not None, r.d or 0) for r in members]
        assert order == sorted(order)
    firsts = {r.g: (r.d, r.t) for r in out if r.rn == 1}
    picked = {r.g: (r.d, r.t) for r in first_per_group(df, ["g"], ["d"]).collect()}
    assert picked == firsts


def test_number_within_global_positions(spark):
    df = spark.createDataFrame([(i % 7, None if i % 5 == 0 else i) for i in range(500)], "a long, b long")
    out = number_within(df, [], ["a", "b"], rn="pos", rn_type="bigint").collect()
    out.sort(key=lambda r: r.pos)
    assert [r.pos for r in out] == list(range(1, 501))
    keys = [(r.a, r.b is not None, r.b or 0) for r in out]
    assert keys == sorted(keys)


def test_covered_points_matches_brute_force(spark):
    rng = random.Random(11)
    base = dt.datetime(2024, 1, 1)
    spans, points = [], []
    for i in range(1500):
        g = "hot" if i % 3 else f"g{i % 9}"
        start = None if i % 50 == 0 else base + dt.timedelta(days=rng.randint(0, 300))
        end = None if i % 7 == 0 else (start or base) + dt.timedelta(days=rng.randint(-5, 40))
        spans.append((g, start, end))
    for i in range(800):
        g = "hot" if i % 2 else f"g{i % 11}"
        points.append((g, base + dt.timedelta(days=rng.randint(-10, 360))))
    s_df = spark.createDataFrame(spans, "g string, s timestamp_ntz, e timestamp_ntz")
    p_df = spark.createDataFrame(points, "g string, at timestamp_ntz")
    got = {(r.g, r.at) for r in covered_points(p_df, s_df, ["g"], "at", "s", "e").collect()}
    want = {
        (g, at) for g, at in points
        if any(sg == g and s is not None and s <= at and (e is None or e >= at) for sg, s, e in spans)
    }
    assert got == want and want


def test_running_sum_carries_past_a_slice_without_values(spark):
    from carepath.operators.ranking import running_within

    df = spark.createDataFrame([("a", 1, None), ("a", 0, 0), ("b", 0, None)], "g string, o int, v int")
    got = {(r.g, r.o): r.running for r in running_within(df, ["g"], ["o"], "v", "sum", partitions=3).collect()}
    assert got == {("a", 0): 0, ("a", 1): 0, ("b", 0): None}


def test_running_and_numbers_do_not_depend_on_exchange_reuse(spark, scratch):
    """Slices are cut once, so a further column or a second shuffle changes nothing."""
    from carepath.operators.ranking import running_within

    made = spark.range(0, 60_000, 1, 8).selectExpr("id % 3 as g", "hash(id) as o", "id", "1L as one", "repeat('x', int(id % 7)) as extra")
    made.write.parquet(f"{scratch}/rows")
    df = spark.read.parquet(f"{scratch}/rows")
    sums = running_within(df, ["g"], ["o", "id"], "one").groupBy("g").agg(F.max("running").alias("n")).collect()
    assert {r.n for r in sums} == {20_000}
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        out = number_within(df, ["g"], ["o"]).groupBy("g").agg(F.max("rn").alias("top"), F.countDistinct("rn").alias("n")).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert {(r.top, r.n) for r in out} == {(20_000, 20_000)}


def test_staged_files_go_on_release(spark):
    import os

    from carepath.sources.staging import StagedResults, checkpoint_root

    folder = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    with StagedResults(spark, "checkpoint") as staged:
        staged.stage("a", spark.range(5).toDF("x"))
        assert staged.stage("a", spark.range(6).toDF("x")).count() == 6
        assert len(set(os.listdir(folder)) - before) == 1
    assert set(os.listdir(folder)) == before
