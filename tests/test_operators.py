"""Operators against brute-force results on small rows built here, odd rows included."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.operators.keys import assign_dense_keys
from salesmart.operators.merge import DuplicateMergeKeyError, merge_replace
from salesmart.operators.prefix import positions, prefix_aggregate
from salesmart.operators.quantiles import exact_quantiles
from salesmart.operators.sketches import heavy_hitters
from salesmart.operators.survivor import latest_attribute
from salesmart.operators.topk import top_k_with_ties


def _skewed_rows(n=3000, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if i % 3 else rng.choice(["a", "b", "c", None])
        rows.append((group, rng.randint(-5, 40), i, rng.choice([None, 1, 2, 3, 7])))
    return rows


def test_prefix_sum_and_max_match_brute_force(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "g string, v int, id int, w int")
    got_sum = {
        r.id: r.run
        for r in prefix_aggregate(df, ["v", "id"], "w", "run", partition_by=["g"], slices=7).collect()
    }
    got_max = {
        r.id: r.run
        for r in prefix_aggregate(
            df, ["v", "id"], "w", "run", partition_by=["g"], how="max", inclusive=False, slices=5
        ).collect()
    }
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        total, best = 0, None
        for r in members:
            total += r[3] or 0
            assert got_sum[r[2]] == total
            assert got_max[r[2]] == best
            if r[3] is not None:
                best = r[3] if best is None else max(best, r[3])


def test_positions_are_dense_within_groups(spark):
    rows = _skewed_rows(1000)
    df = spark.createDataFrame(rows, "g string, v int, id int, w int")
    placed = positions(df, [F.col("v").desc(), "id"], "pos", partition_by=["g"], slices=4).collect()
    by_group = {}
    for r in placed:
        by_group.setdefault(r.g, []).append((r.pos, -r.v, r.id))
    for items in by_group.values():
        items.sort()
        assert [p for p, _, _ in items] == list(range(len(items)))
        assert [(v, i) for _, v, i in items] == sorted((v, i) for _, v, i in items)


def test_dense_keys_follow_code_point_order_and_offset(spark):
    # made-up member ids, including case, padding and non-ASCII text
    ids = ["b", "B", " a", "a", "é", "z", "ä", "-x", "10", "9"]
    df = spark.createDataFrame([(i,) for i in ids], "k string").repartition(3)
    keyed = {r.k: r.key for r in assign_dense_keys(df, "k", "key", 40).collect()}
    expected = sorted(ids, key=lambda s: s.encode("utf-8"))
    assert [keyed[k] for k in expected] == list(range(41, 41 + len(ids)))


def test_top_k_with_ties_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.choice([2020, 2021]), f"B{i:03d}", rng.randint(0, 12)) for i in range(400)]
    df = spark.createDataFrame(rows, "year int, branch string, units int")
    got = {(r.year, r.branch): r.rank for r in top_k_with_ties(df, ["year"], ["branch"], "units", 10, salt_buckets=13).collect()}
    expected = {}
    for y, b, u in rows:
        rank = 1 + sum(1 for y2, _, u2 in rows if y2 == y and u2 > u)
        if rank <= 10:
            expected[(y, b)] = rank
    assert got == expected


def test_heavy_hitters_bounds(spark):
    rng = random.Random(11)
    rows = [("big", 50)] * 40 + [("mid", 7)] * 30 + [(f"m{i}", rng.randint(1, 3)) for i in range(3000)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "item string, w int").repartition(6)
    total = sum(w for _, w in rows)
    exact = {}
    for item, w in rows:
        exact[item] = exact.get(item, 0) + w
    got = {r.item: r.estimate for r in heavy_hitters(df, "item", "w", 0.01, capacity=200).collect()}
    for item, units in exact.items():
        if units >= 0.01 * total:
            assert item in got
    for item, est in got.items():
        assert exact[item] >= 0.005 * total
        assert abs(est - exact[item]) <= total / 201


def test_latest_attribute_ranks_null_names_lowest(spark):
    df = spark.createDataFrame(
        [("x", "DT1", "old"), ("x", "DT2", None), ("x", "DT2", "new"), ("y", "DT3", None), (None, "DT9", "n")],
        "k string, date_id string, name string",
    )
    got = {r.k: r.name for r in latest_attribute(df, "k", "name").collect()}
    assert got == {"x": "new", "y": None}


def test_merge_replaces_matches_keeps_repeats_and_inserts(spark):
    target = spark.createDataFrame(
        [(1, None, 10), (1, None, 11), (2, 5, 20), (3, 3, 30)], "a int, b int, v int"
    )
    source = spark.createDataFrame([(1, None, 99), (2, 6, 21), (4, 4, 40)], "a int, b int, v int")
    got = sorted(tuple(r) for r in merge_replace(target, source, ["a", "b"]).collect())
    assert got == sorted([(1, None, 99), (1, None, 99), (2, 5, 20), (3, 3, 30), (2, 6, 21), (4, 4, 40)])


def test_merge_refuses_repeated_source_keys(spark):
    target = spark.createDataFrame([(1, 10)], "a int, v int")
    source = spark.createDataFrame([(None, 1), (None, 2)], "a int, v int")
    with pytest.raises(DuplicateMergeKeyError):
        merge_replace(target, source, ["a"])


def test_merge_matches_a_python_merge_on_random_rows(spark):
    rng = random.Random(17)

    def key():
        return (rng.choice([None, 1, 2, 3]), rng.choice([None, "a", "b"]))

    target = [(*key(), rng.randint(0, 9)) for _ in range(60)]
    source_keys = list({key() for _ in range(20)})
    source = [(*k, 100 + i) for i, k in enumerate(source_keys)]
    by_key = {(a, b): v for a, b, v in source}
    expected = [(a, b, by_key.get((a, b), v)) for a, b, v in target]
    target_keys = {(a, b) for a, b, _ in target}
    expected += [(a, b, v) for a, b, v in source if (a, b) not in target_keys]
    schema = "a int, b string, v int"
    got = merge_replace(spark.createDataFrame(target, schema), spark.createDataFrame(source, schema), ["a", "b"])
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)


def test_resent_file_detection_on_built_files(spark):
    from salesmart.plans.audits import resent_file_duplicates

    # made-up landed lines for the test
    schema = ("file_name string, line_no int, branch_id string, dealer_id string, model_id string, "
              "revenue long, units_sold int, date_id string, day int, month int, year int, "
              "branch_name string, dealer_name string, product_name string, landed_at timestamp")

    def lines(name, at, content):
        import datetime as dt
        return [(name, n, b, "D", "M-1", r, 1, "DT00001", 1, 1, 2021, None, "Dee", "P", dt.datetime(2021, 1, at))
                for n, b, r in content]

    base = [(2, "B1", 10), (3, None, 20)]
    rows = (
        lines("orig.csv", 1, base)
        + lines("orig.csv", 1, base[:1])              # re-landed copy of a line
        + lines("orig_resend.csv", 5, base)           # same content, later
        + lines("twin.csv", 1, base)                  # same content, same arrival
        + lines("part.csv", 6, base[:1])              # only part of the content
        + lines("other.csv", 7, [(2, "B1", 11), (3, None, 20)])
    )
    got = sorted(tuple(r) for r in resent_file_duplicates(spark.createDataFrame(rows, schema)).collect())
    assert got == [("orig_resend.csv", "orig.csv", 2)]


def test_late_rows_on_built_landings(spark):
    import datetime as dt

    from salesmart.plans.audits import late_arriving_rows

    def at(day):
        return dt.datetime(2021, 1, day)

    # made-up landings for the test: f2 brings a period below one already landed,
    # f3 resends f1 later, and a row without a period is never late.
    rows = [
        ("f1", 2, at(1), "DT00005"), ("f1", 3, at(1), "DT00006"),
        ("f2", 2, at(2), "DT00004"), ("f2", 3, at(2), "DT00007"), ("f2", 4, at(2), None),
        ("f3", 2, at(3), "DT00005"), ("f3", 3, at(3), "DT00006"),
        ("f1", 2, at(1), "DT00005"),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no int, landed_at timestamp, date_id string")
    got = sorted((r.file_name, r.line_no, r.date_id, r.prior_max) for r in late_arriving_rows(df).collect())
    assert got == [
        ("f2", 2, "DT00004", "DT00006"),
        ("f3", 2, "DT00005", "DT00007"),
        ("f3", 3, "DT00006", "DT00007"),
    ]


def test_exact_quantiles_match_brute_force(spark):
    rng = np.random.default_rng(5)
    groups = {
        "one": [4.0],
        "two": [1.0, 2.0],
        "three": [3.0, 1.0, 9.0],
        "tied": [7.0] * 900 + [8.0] * 300 + [1.0],
        "many": rng.lognormal(size=4001).tolist(),
        "stepped": rng.integers(0, 5, 3000).astype(float).tolist(),
    }
    rows = [(g, v) for g, values in groups.items() for v in values] + [(None, 1.0), ("one", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    for shares in ([0.5], [0.25, 0.75], [0.0, 0.5, 0.501, 1.0]):
        found = {r.g: r for r in exact_quantiles(df, "g", "v", shares, "n", accuracy=100).collect()}
        assert found.keys() == groups.keys()
        for g, values in groups.items():
            assert found[g].n == len(values)
            assert found[g].quantiles == pytest.approx(np.quantile(values, shares).tolist())
