"""The chunked ranking and ordered collection agree with brute force on skewed groups."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from ledgerlink.functions.ranking import allocate_ids, count_smaller, ordered_collect, rank_within
from ledgerlink.operators import edits as ed


def skewed_rows(seed: int, n: int = 3000):
    rng = random.Random(seed)
    rows, used = [], set()
    for _ in range(n):
        group = "hot" if rng.random() < 0.4 else (None if rng.random() < 0.05 else f"g{rng.randint(0, 40)}")
        value = rng.randint(-5000, 50000)
        while (group, value) in used:
            value = rng.randint(-5000, 50000)
        used.add((group, value))
        rows.append((group, value, f"v{value}"))
    return rows


def test_rank_within_many_small_chunks(spark):
    rows = skewed_rows(7)
    df = spark.createDataFrame(rows, "g string, o bigint, v string")
    got = {(r["g"], r["o"]): r["place"] for r in rank_within(df, ["g"], "o", "place", bucket_width=16).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        for i, o in enumerate(sorted(r[1] for r in rows if r[0] == g), start=1):
            expected[(g, o)] = i
    assert got == expected


def test_rank_within_reports_group_size(spark):
    rows = skewed_rows(11, 500)
    df = spark.createDataFrame(rows, "g string, o bigint, v string")
    got = {(r["g"], r["o"]): r["n"] for r in rank_within(df, ["g"], "o", "place", bucket_width=8, size_out="n").collect()}
    sizes = {g: sum(1 for r in rows if r[0] == g) for g in {r[0] for r in rows}}
    assert got == {(r[0], r[1]): sizes[r[0]] for r in rows}


def test_count_smaller_hot_group_across_partitions(spark):
    rng = random.Random(5)
    points = [("hot" if rng.random() < 0.5 else f"g{rng.randint(0, 9)}", rng.randint(0, 300)) for _ in range(2000)]
    queries = [(i, "hot" if rng.random() < 0.5 else f"g{rng.randint(0, 12)}", rng.randint(-5, 305)) for i in range(400)]
    p = spark.createDataFrame(points, "g string, v bigint")
    q = spark.createDataFrame(queries, "qid bigint, g string, v bigint")
    expected = {i: sum(1 for pg, pv in points if pg == g and pv < v) for i, g, v in queries}
    for parts in (1, 6, 23):
        got = {r["qid"]: r["below"] for r in count_smaller(p, q, ["g"], "v", "qid", "below", parts).collect()}
        assert got == expected


def test_late_edits_hot_account_against_brute_force(spark):
    rng = random.Random(9)
    base = datetime(2026, 3, 1)
    rows, edit_id = [], 0
    for account, n in (("hot", 700), ("a", 1), ("b", 2), ("c", 9), ("d", 40)):
        for _ in range(n):
            edit_id += rng.randint(1, 3)
            modified = base + timedelta(seconds=10 * edit_id)
            # Arrival delays repeat so that arrival times tie across edits.
            received = modified + timedelta(seconds=rng.choice([0, 5, 5, 40, 2000, 20]))
            rows.append((edit_id, account, "update", modified, received))
    rows += rows[:25]
    df = spark.createDataFrame(
        rows, "edit_id bigint, account_id string, action string, modified_at timestamp, received_at timestamp"
    )
    distinct = {r[0]: r for r in rows}
    expected = {}
    for e in distinct.values():
        newer = sum(1 for o in distinct.values() if o[1] == e[1] and o[0] > e[0] and o[4] < e[4])
        if newer:
            expected[e[0]] = (e[1], e[4], int((e[4] - e[3]).total_seconds() // 1), newer)
    for parts in (None, 13):
        got = {
            r["edit_id"]: (r["account_id"], r["received_at"], r["delay_seconds"], r["newer_arrived"])
            for r in ed.late_edits(df, parts).collect()
        }
        assert got == expected


def test_late_edits_and_count_smaller_on_empty_input(spark):
    schema = "edit_id bigint, account_id string, action string, modified_at timestamp, received_at timestamp"
    assert ed.late_edits(spark.createDataFrame([], schema)).collect() == []
    q = spark.createDataFrame([(1, "g", 5)], "qid bigint, g string, v bigint")
    none = spark.createDataFrame([], "g string, v bigint")
    assert [tuple(r) for r in count_smaller(none, q, ["g"], "v", "qid", "below").collect()] == [(1, 0)]


def test_allocate_ids_above_existing(spark):
    new = spark.createDataFrame([(k,) for k in (50, 3, 99, 7)], "owner bigint")
    existing = spark.createDataFrame([(10,), (42,)], "id bigint")
    got = sorted(tuple(r) for r in allocate_ids(new, existing, "owner", "new_id").collect())
    assert got == [(3, 43), (7, 44), (50, 45), (99, 46)]
    empty = spark.createDataFrame([], "id bigint")
    assert sorted(r["new_id"] for r in allocate_ids(new, empty, "owner", "new_id").collect()) == [1, 2, 3, 4]


def test_ordered_collect_hot_group_across_partitions(spark):
    rows = [r for r in skewed_rows(11) if r[0] is not None]
    df = spark.createDataFrame(rows, "g string, o bigint, v string").withColumn("o", F.format_string("%08d", F.col("o") + 10000))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = ordered_collect(
            df, "g", "o", ["v"], "items", extra_aggs=[(F.count(F.lit(1)), F.sum, "n"), (F.min("v"), F.min, "first_v")]
        ).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    got = {r["g"]: ([tuple(i) for i in r["items"]], r["n"], r["first_v"]) for r in out}
    expected = {}
    for g in {r[0] for r in rows}:
        items = sorted((f"{o + 10000:08d}", v) for gg, o, v in rows if gg == g)
        expected[g] = (items, len(items), min(v for _, v in items))
    assert got == expected
