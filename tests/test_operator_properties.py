"""Randomised checks of the grouping operators against plain Python."""

import collections
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carepath.operators.joins import drop_fully_scheduled, keep_unscheduled
from carepath.operators.ranking import latest_per_key, running_within

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.sampled_from(["a", "b", "hot", None])
small = st.one_of(st.none(), st.integers(-3, 3))


@SETTINGS
@given(st.lists(st.tuples(keys, st.integers(0, 50), small), min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1])))
def test_running_sum_and_max(spark, rows):
    rows = rows + [("a", 98, None), ("a", 99, 1)]
    df = spark.createDataFrame(rows, "g string, o int, v int")
    for how, fn in (("sum", sum), ("max", max)):
        got = {(r.g, r.o): r.running for r in running_within(df, ["g"], ["o"], "v", how, partitions=3).collect()}
        for g, o, _ in rows:
            seen = [v for gg, oo, v in rows if gg == g and oo <= o and v is not None]
            assert got[(g, o)] == (fn(seen) if seen else None)


@SETTINGS
@given(st.lists(st.tuples(keys, st.one_of(st.none(), st.integers(0, 9)), st.sampled_from(["x", "y", None])), min_size=1, max_size=40))
def test_latest_per_key_picks_a_top_row(spark, rows):
    df = spark.createDataFrame(rows, "k string, d int, v string")
    got = {r.k: (r.d, r.v) for r in latest_per_key(df, ["k"], ["d"]).collect()}
    assert set(got) == {k for k, _, _ in rows}
    for k, (d, v) in got.items():
        dates = [dd for kk, dd, _ in rows if kk == k]
        top = max((x for x in dates if x is not None), default=None)
        assert d == top and (k, d, v) in rows


appointment = st.tuples(st.integers(1, 5), st.integers(100, 110), st.booleans())


@SETTINGS
@given(st.lists(appointment, max_size=25), st.lists(st.integers(1, 6), min_size=1, max_size=8))
def test_unscheduled_rules_match_the_naive_join(spark, appts, referrals):
    day = dt.datetime(2025, 7, 1)
    a_rows = [(rid, aid, None if undated else day) for rid, aid, undated in appts]
    a_df = spark.createDataFrame(a_rows, "rid long, aid long, d timestamp_ntz")
    left = spark.createDataFrame([(r,) for r in referrals], "rid long")
    naive = collections.Counter()
    for r in referrals:
        mine = [x for x in a_rows if x[0] == r]
        if not mine:
            naive[(r, None)] += 1
        for _, aid, d in mine:
            if d is None:
                naive[(r, aid)] += 1
    got = collections.Counter((x.rid, x.aid) for x in keep_unscheduled(left, a_df, "rid", "d").collect())
    assert got == naive
    kept = {x.rid for x in drop_fully_scheduled(left, a_df, "rid", "d").collect()}
    assert kept == {r for r, _ in naive}


@SETTINGS
@given(st.lists(st.tuples(keys, small, st.sampled_from(["x", "y", None])), min_size=1, max_size=50))
def test_number_within_numbers_each_group_without_gaps(spark, rows):
    from carepath.operators.ranking import first_per_group, number_within

    df = spark.createDataFrame(rows, "g string, d int, t string")
    out = number_within(df, ["g"], ["d"], partitions=3).collect()
    assert collections.Counter((r.g, r.d, r.t) for r in out) == collections.Counter(rows)
    groups = collections.defaultdict(list)
    for r in out:
        groups[r.g].append(r)
    for members in groups.values():
        members.sort(key=lambda r: r.rn)
        assert [r.rn for r in members] == list(range(1, len(members) + 1))
        ends = [(r.d is not None, r.d or 0) for r in members]
        assert ends == sorted(ends)
    firsts = {r.g: (r.d, r.t) for r in out if r.rn == 1}
    assert {r.g: (r.d, r.t) for r in first_per_group(df, ["g"], ["d"]).collect()} == firsts
