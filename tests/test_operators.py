"""Small hand-made inputs for the reusable operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streamlens.operators.joins import outer_join_with_fill
from streamlens.operators.lookup import MissingKeyError, broadcast_lookup
from streamlens.operators.ranking import top_n, top_n_per_group
from streamlens.operators.routing import branch, cogroup, connect, route_rows
from streamlens.operators.windows import block_average, count_window

BASE = dt.datetime(2024, 3, 1)


@pytest.fixture
def counts(spark):
    return spark.createDataFrame(
        [(1, BASE + dt.timedelta(minutes=40 * i), i, v) for i, v in enumerate([3, 5, 7, 4, 2])],
        "k int, ts timestamp, seq long, v int")


@pytest.mark.parametrize("size,every,want", [
    (2, 2, [8, 11]), (None, 2, [8, 19]), (3, 2, [8, 16]), (None, 1, [3, 8, 15, 19, 21])])
def test_count_windows(counts, size, every, want):
    out = count_window(counts, keys=["k"], order=["ts", "seq"], value="v", size=size, every=every)
    assert [r.total for r in out.orderBy("n").collect()] == want


def test_block_average(counts):
    out = block_average(counts, keys=["k"], order=["ts", "seq"], value="v")
    assert [r.average for r in out.orderBy("n").collect()] == [4, 5]


def test_outer_joins_fill_only_missing_sides(spark):
    users = spark.createDataFrame([(1, "la"), (2, "lb"), (3, "lc")], "id int, name string")
    cities = spark.createDataFrame([(6, "shanghai"), (2, "beijing"), (4, None)], "id int, city string")
    sizes = {how: users.join(cities, "id", how).count() for how in ("inner", "left", "right", "full")}
    assert sizes == {"inner": 1, "left": 3, "right": 3, "full": 5}
    full = outer_join_with_fill(users, cities, ["id"], "full", {"name": "null", "city": "null"})
    got = {r.id: (r.name, r.city) for r in full.collect()}
    # A real NULL city on a matched key would stay NULL; only missing sides are filled.
    assert got == {1: ("la", "null"), 2: ("lb", "beijing"), 3: ("lc", "null"),
                   4: ("null", None), 6: ("null", "shanghai")}


def test_broadcast_lookup_modes(spark):
    rows = spark.createDataFrame([("la",), ("lb",), ("zz",)], "name string")
    ages = spark.createDataFrame([("la", 21, 1), ("la", 22, 2), ("lb", 23, 1)],
                                 "name string, age int, version int")
    got = broadcast_lookup(rows, ages, key="name", values=["age"], latest_by="version")
    assert {(r.name, r.age) for r in got.collect()} == {("la", 22), ("lb", 23), ("zz", None)}
    dropped = broadcast_lookup(rows, ages, key="name", values=["age"], on_missing="drop")
    assert dropped.count() == 2
    with pytest.raises(MissingKeyError):
        broadcast_lookup(rows, ages, key="name", values=["age"], on_missing="error")


def test_ranking_fixture(spark):
    ranked = spark.createDataFrame(
        [(1, 2, "zs"), (2, 4, "ls"), (3, 3, "ww"), (4, 1, "xw"), (5, 1, "aw"), (6, 1, "mw")],
        "seq long, k int, v string")
    assert [r.v for r in top_n(ranked, [F.col("seq")], 3).collect()] == ["zs", "ls", "ww"]
    per = top_n_per_group(ranked.filter("k = 1"), ["k"], [F.col("seq")], 2)
    assert [r.v for r in per.orderBy("rank").collect()] == ["xw", "aw"]
    top = top_n(ranked, [F.col("k").asc(), F.col("v").desc()], 3)
    assert [r.v for r in top.collect()] == ["xw", "mw", "aw"]


def test_route_connect_cogroup(spark):
    vals = spark.createDataFrame([(2,), (4,), (7,), (6,), (8,), (9,)], "v int")
    routed = route_rows(vals, {"big": F.col("v") > 5, "even": F.col("v") % 2 == 0})
    assert sorted(r.v for r in branch(routed, "big").collect()) == [6, 7, 8, 9]
    assert sorted(r.v for r in branch(routed, "even").collect()) == [2, 4, 6, 8]
    a = spark.createDataFrame([(1, "x")], "id int, s string")
    b = spark.createDataFrame([(2.5,)], "d double")
    both = connect(a, b, lambda d: d.select(F.col("s").alias("label")),
                   lambda d: d.select(F.col("d").cast("string").alias("label")))
    assert sorted((r.side, r.label) for r in both.collect()) == [("a", "x"), ("b", "2.5")]
    authors = spark.createDataFrame([("a1", "n1"), ("a2", "n2"), ("a3", "n3")], "aid string, name string")
    posts = spark.createDataFrame([("p1", "n1"), ("p2", "n1"), ("p3", "n2"), ("p4", "n4")],
                                  "pid string, name string")
    g = {r.name: (r.left, r.right) for r in cogroup(authors, posts, key="name", a_value="aid",
                                                    b_value="pid").collect()}
    assert g == {"n1": (["a1"], ["p1", "p2"]), "n2": (["a2"], ["p3"]), "n3": (["a3"], []),
                 "n4": ([], ["p4"])}


def test_reductions_fixture(spark):
    nums = spark.createDataFrame([(i,) for i in range(1, 8)], "v int")
    even = F.col("v") % 2 == 0
    row = nums.agg(F.sum("v"), F.product("v"), F.sum(F.when(even, F.col("v")).otherwise(0)),
                   F.sum(F.when(~even, F.col("v")).otherwise(0))).first()
    assert tuple(row) == (28, 5040.0, 12, 16)


def test_observed_counters(spark):
    from pyspark.sql import Observation
    obs = Observation("rows")
    df = spark.range(10).observe(obs, F.count(F.lit(1)).alias("n"), F.sum("id").alias("s"))
    df.write.format("noop").mode("overwrite").save()
    assert obs.get == {"n": 10, "s": 45}


def _brute_sessions(times, gap):
    out, start, last, n = [], None, None, 0
    for t in sorted(times):
        if last is None or t - last > gap:
            if last is not None:
                out.append((start, last, n))
            start, n = t, 0
        last, n = t, n + 1
    out.append((start, last, n))
    return out


def test_sessions_any_chunking_property(spark):
    import random
    from streamlens.operators.sessions import sessions
    rng = random.Random(11)
    rows, want = [], {}
    for k in range(5):
        times = sorted(rng.choice(range(0, 4000, 7)) + rng.random() for _ in range(rng.randint(1, 40)))
        want[k] = [(BASE + dt.timedelta(seconds=s), BASE + dt.timedelta(seconds=e + 300), n)
                   for s, e, n in _brute_sessions(times, 300)]
        # Chunks are assigned at random: merging must not depend on them.
        rows += [(k, BASE + dt.timedelta(seconds=t), rng.randint(0, 3)) for t in times]
    df = spark.createDataFrame(rows, "k int, ts timestamp, chunk int")
    got = {}
    for r in sessions(df, keys=["k"], time="ts", gap_seconds=300, chunk_col="chunk").collect():
        got.setdefault(r.k, []).append((r.session_start, r.session_end, r.rows))
    assert {k: sorted(v) for k, v in got.items()} == want
