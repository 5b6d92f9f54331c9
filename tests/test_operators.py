"""DataFrame operators against brute-force answers on rows built here."""

from __future__ import annotations

import collections
import datetime as dt
import random

from pyspark.sql import functions as F

from strata.operators import (
    asc,
    close_intervals,
    dense_number,
    desc_nulls_first,
    hot_keys,
    keep_latest,
    key_violations,
    lookup_join,
    not_in,
    surrogate_key,
)

D = dt.date


def test_keep_latest_prefers_null_date_and_drops_null_keys(spark):
    df = spark.createDataFrame(
        [(1, D(2020, 1, 1), "a"), (1, D(2021, 1, 1), "b"), (2, D(2021, 1, 1), "c"), (2, None, "d"),
         (None, D(2022, 1, 1), "e")],
        "k bigint, d date, v string",
    )
    got = sorted(tuple(r) for r in keep_latest(df, "k", "d").collect())
    assert got == [(1, D(2021, 1, 1), "b"), (2, None, "d")]


def test_close_intervals(spark):
    rows = [
        (1, "A", D(2019, 3, 1)), (2, "A", D(2020, 3, 1)),
        (3, "B", D(2020, 1, 1)), (4, "B", D(2020, 1, 1)), (5, "B", D(2020, 6, 1)),
        (6, "C", D(2019, 3, 1)), (7, "C", None),
        (8, None, D(2018, 1, 1)), (9, None, D(2018, 2, 1)),
    ]
    df = spark.createDataFrame(rows, "id bigint, k string, s date")
    got = {r.id: r.e for r in close_intervals(df, "k", "s", "id", "e").collect()}
    assert got[1] == D(2020, 2, 29) and got[2] is None
    # equal starts: one ends the day before its own start, the other before the next start
    assert sorted([got[3], got[4]], key=str) == [D(2019, 12, 31), D(2020, 5, 31)]
    assert got[5] is None
    assert got[6] is None and got[7] is None
    assert got[8] == D(2018, 1, 31) and got[9] is None


def test_not_in_sql_semantics(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "v int")

    def run(right_values):
        right = spark.createDataFrame([(v,) for v in right_values], "k int")
        return sorted((r.v for r in not_in(left, "v", right, "k").collect()), key=lambda x: (x is None, x))

    assert run([1]) == [2]
    assert run([1, None]) == []
    assert run([]) == [1, 2, None]


def test_key_violations(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    got = collections.Counter(tuple(r) for r in key_violations(df, "k").collect())
    assert got == collections.Counter([(1, 2), (None, 1)])


def _random_rows(n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        k = rnd.choice([None, 1, 2, 3, 3, 3, 3, 4])
        d = rnd.choice([None, D(2020, 1, 1), D(2021, 5, 5), D(2019, 7, 7)])
        v = rnd.choice([None, "x", "y", "z", "é"])
        rows.append((k, d, v))
    rows += [(3, D(2020, 1, 1), "x")] * 40  # a hot group of identical copies
    return rows


def _sort_key(value, nulls_last=True):
    return (value is None, value) if nulls_last else (value is not None, value)


def test_surrogate_key_is_dense_and_ordered_over_many_buckets(spark):
    rows = _random_rows(300, 1)
    df = spark.createDataFrame(rows, "k bigint, d date, v string")
    numbered = surrogate_key(df, "key", [asc("k"), asc("d")], rows_per_bucket=7, chunk_rows=5)
    got = sorted((r.key, r.k, r.d, r.v) for r in numbered.collect())
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    expected = sorted(rows, key=lambda r: (_sort_key(r[0]), _sort_key(r[1]), _sort_key(r[2])))
    assert [g[1:] for g in got] == expected


def test_rank_within_groups_newest_first(spark):
    rows = _random_rows(200, 2)
    df = spark.createDataFrame(rows, "k bigint, d date, v string")
    ranked = dense_number(df, "rank", [desc_nulls_first("d")], ["k"], rows_per_bucket=5, chunk_rows=3)
    got = collections.defaultdict(list)
    for r in ranked.collect():
        got[r.k].append((r.rank, r.d, r.v))
    assert sum(len(v) for v in got.values()) == len(rows)
    for k, items in got.items():
        items.sort()
        assert [i[0] for i in items] == list(range(1, len(items) + 1))
        dates = [i[1] for i in items]
        # NULL dates first, then newest first
        keyed = [(d is not None, -(d.toordinal()) if d else 0) for d in dates]
        assert keyed == sorted(keyed)


def test_numbering_exchanges_each_column_once(spark):
    """Nor does it number rows a second time for groups of copies that aren't there."""
    df = spark.createDataFrame([(i % 7, f"v{i}") for i in range(50)], "k bigint, v string")
    numbered = dense_number(df, "n", [asc("k")], rows_per_bucket=10)
    plan = numbered._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [sum(_n") == 1 and "Union" not in plan
    assert [r["k"] for r in numbered.orderBy("n").collect()] == sorted(i % 7 for i in range(50))


def test_lookup_join_with_salted_hot_keys_matches_plain_join(spark):
    rnd = random.Random(3)
    left_rows = [(i, rnd.choice([1, 1, 1, 1, 2, 3, None, 9])) for i in range(400)]
    right_rows = [(1, "one"), (2, "two"), (2, "two-again"), (3, "three"), (None, "null")]
    left = spark.createDataFrame(left_rows, "id int, k int")
    right = spark.createDataFrame(right_rows, "rk int, label string")
    joined = lookup_join(left, right, "k", "rk", sample_fraction=1.0, hot_rows=20, salt_buckets=4)
    got = collections.Counter(tuple(r) for r in joined.collect())
    expected = collections.Counter()
    for i, k in left_rows:
        matches = [label for rk, label in right_rows if k is not None and rk == k]
        for label in matches or [None]:
            expected[(i, k, label)] += 1
    assert got == expected
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in plan and F is not None


def test_hot_keys_are_the_same_on_every_evaluation(spark):
    rows = [(i, 1 if i % 3 else i % 7) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, k int").repartition(8)
    picks = [
        sorted(r._hk for r in hot_keys(df, "k", sample_fraction=0.2, hot_rows=50, max_hot_keys=30).collect())
        for _ in range(3)
    ]
    assert picks[0] == picks[1] == picks[2] == list(range(7))  # each holds over a thirtieth of the rows
    above_a_third = hot_keys(df, "k", sample_fraction=0.2, hot_rows=50, max_hot_keys=3)
    assert [r._hk for r in above_a_third.collect()] == [1]
