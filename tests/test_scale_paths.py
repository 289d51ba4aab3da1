"""Skew-safe joins, ordered positions, similarity, components and estimates.

Each is checked against a brute-force computation on small made-up rows that
include a hot key or a hot group.
"""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardledger.operators import graph, lists
from cardledger.operators.skew import bucketed_running_sum, ordered_positions, salted_join


def test_salted_join_equals_plain_join(spark):
    rng = random.Random(7)
    big = [(f"l{i % 13}", i, "hot" if i % 3 else f"k{i % 17}") for i in range(600)]
    small = [("hot", f"p{j}") for j in range(5)] + [(f"k{j}", f"q{j}") for j in range(0, 17, 2)]
    rng.shuffle(big)
    b = spark.createDataFrame(big, "list_path string, line_no int, name_key string")
    s = spark.createDataFrame(small, "name_key string, uuid string")
    salted = salted_join(b, s, "name_key", ["list_path", "line_no"], "inner", hot_key_rows=50)
    plain = b.join(s, "name_key", "inner")
    assert sorted(map(tuple, salted.select(*plain.columns).collect())) == sorted(map(tuple, plain.collect()))
    left = salted_join(b, s, "name_key", ["list_path", "line_no"], "left", hot_key_rows=50)
    assert left.count() == b.join(s, "name_key", "left").count()


def test_ordered_positions_match_row_number(spark):
    rows = [("hot", f"n{i % 37}", i) for i in range(3000)] + [(f"g{i % 9}", f"n{i}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, name string, i int")
    got = ordered_positions(df, ["name", "i"], group_col="g", partitions=7)
    want = df.withColumn("row_pos", F.row_number().over(Window.partitionBy("g").orderBy("name", "i")))
    assert sorted(map(tuple, got.select("g", "name", "i", "row_pos").collect())) == sorted(
        map(tuple, want.select("g", "name", "i", "row_pos").collect())
    )
    flat = ordered_positions(df, ["g", "name", "i"], partitions=5)
    assert sorted(r.row_pos for r in flat.collect()) == list(range(1, df.count() + 1))


def test_bucketed_running_sum_matches_window(spark):
    rng = random.Random(11)
    rows = [("hot", "k", n * 3 + 1, rng.randint(1, 9)) for n in range(400)]
    rows += [(f"l{i % 5}", f"k{i % 3}", i * 7, rng.randint(1, 4)) for i in range(120)]
    rows += [("neg", "k", -n, 1) for n in range(10)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, k string, line_no int, w int")
    got = bucketed_running_sum(df, ["g", "k"], "line_no", "w", "before", bucket_bits=2)
    earlier = Window.partitionBy("g", "k").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("before", F.coalesce(F.sum("w").over(earlier), F.lit(0)).cast("long"))
    cols = ["g", "k", "line_no", "w", "before"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


# Made-up catalog: one name in two spellings that share a key, a hot name with
# many printings, an unpriced printing and a name no list asks for.
_CARDS = (
    [(f"h{j:02d}", "Moor", f"S{j % 7}", f"Set {j % 7}") for j in range(12)]
    + [("a1", "Æther Bolt", "S1", "Set 1"), ("a2", "Æther Bolt", "S0", "Set 0")]
    + [("b1", "Blade", "S2", "Set 2"), ("b2", "blade", "S1", "Set 1"), ("b3", "Blade", "S1", "Set 1")]
    + [("z1", "Zed", "S3", "Set 3")]
)


def _list_rows():
    rng = random.Random(5)
    names = ["Moor", "moor ", "Blade", "BLADE", "Æther Bolt", "æther bolt", "Nobody", "Zed"]
    out = []
    for li in range(9):
        for ln in rng.sample(range(1, 80), rng.randint(1, 14)):
            out.append((f"list{li}", ln, rng.choice(names), rng.choice([0, 1, 1, 2, 3, 4, 13])))
    out += [("inventory", ln * 5, "Moor", rng.randint(1, 6)) for ln in range(1, 60)]
    out += [("single", 1, "Zed", 1), ("empty", 1, "Nobody", 4)]
    return out


def _brute_price_list(entries, cards, prices):
    by_key = {}
    for uuid, name, set_code, set_name in cards:
        by_key.setdefault(name.strip(" ").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                                                  "abcdefghijklmnopqrstuvwxyz")), []).append(
            (uuid, name, set_code, set_name))
    rows = {}
    for lp, ln, name, q in entries:
        key = name.strip(" ").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
        for uuid, cname, sc, sn in by_key.get(key, []):
            for c in range(1, q + 1):
                rows.setdefault(lp, []).append((cname, sc, uuid, ln, c, sn, prices.get(uuid, 0.0)))
    out = []
    for lp, rs in rows.items():
        rs.sort(key=lambda r: (r[0].encode("utf-8"), r[1].encode("utf-8"), r[2], r[3], r[4]))
        for pos, (cname, sc, uuid, ln, c, sn, p) in enumerate(rs, 1):
            out.append((lp, pos, ln, c, uuid, cname, sc, sn, p, len(rs)))
    return out


def test_price_list_and_preview_match_brute_force(spark):
    entries = _list_rows()
    prices = {u: round(0.25 * i, 2) for i, (u, *_rest) in enumerate(_CARDS) if u not in ("b2", "h05")}
    e = spark.createDataFrame(entries, "list_path string, line_no int, name string, quantity int")
    cards = spark.createDataFrame(_CARDS, "uuid string, name string, set_code string, set_name string")
    p = spark.createDataFrame(list(prices.items()), "uuid string, average_price double")
    want = _brute_price_list(entries, _CARDS, prices)
    got = lists.price_list(e, cards, p, hot_key_rows=20)
    assert sorted(map(tuple, got.collect())) == sorted(r[:9] for r in want)
    k = 10
    preview = lists.preview_rows(e, cards, p, k=k, hot_key_rows=20)
    want_preview = sorted(
        (lp, pos, total, cname[:30], sc, f"{pr:.2f}")
        for lp, pos, ln, c, uuid, cname, sc, sn, pr, total in want
        if pos <= k or (pos == total and total > k)
    )
    assert sorted(map(tuple, preview.collect())) == want_preview


def _entries(spark, lists_):
    rows = [(lp, i, n, 1) for lp, names in lists_.items() for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "list_path string, line_no int, name string, quantity int")


def _lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_connected_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (4, 5), (6, 6), (7, 3), (9, 8)]
    nodes = list(range(1, 11))
    got = {r.node: r.component for r in graph.connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node int"),
        spark.createDataFrame(edges, "src int, dst int"),
    ).collect()}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    assert got == {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_distinct_estimates_and_top_names(spark):
    names = {f"l{i}": [f"Card {j}" for j in range(i * 7 % 300 + 1)] for i in range(12)}
    names["big"] = [f"Card {j}" for j in range(3000)]
    entries = _entries(spark, names)
    est = {r.list_path: r.distinct_names for r in lists.distinct_names_estimate(entries).collect()}
    exact = {k: len({n.lower() for n in v}) for k, v in names.items()}
    exact[None] = len({n.lower() for v in names.values() for n in v})
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v
    top = {r.name_key: r.copies for r in lists.top_names(entries).collect()}
    total = sum(len(v) for v in names.values())
    counts = {}
    for v in names.values():
        for n in v:
            counts[n.lower()] = counts.get(n.lower(), 0) + 1
    assert set(top) == {k for k, c in counts.items() if c * 1000 >= total}
