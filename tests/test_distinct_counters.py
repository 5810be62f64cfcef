"""Fixed-memory and Bloom-filter distinct counts against exact counts."""

import random

from pyspark.sql import functions as F

from streamlens.operators import aggregates, bloom
from streamlens.plans import activity


def _bound(exact):
    return max(2, 0.08 * exact)


def test_estimates_within_bound_on_activity_log(spark, sf001):
    cmp = activity.approx_users_error(spark, sf001).collect()
    assert cmp
    for r in cmp:
        assert abs(r.approx_users - r.exact_users) <= _bound(r.exact_users)
        assert abs(r.rel_error - abs(r.approx_users - r.exact_users) / r.exact_users) < 1e-12
    exact = {(r.aid, r.type): r.users for r in activity.users_per_activity(spark, sf001).collect()}
    approx = {(r.aid, r.type): r.users for r in activity.approx_users_per_activity(spark, sf001).collect()}
    assert exact.keys() == approx.keys()


def test_estimates_large_key(spark):
    rnd = random.Random(3)
    users = [(k, 1, f"u{rnd.getrandbits(40)}") for k in ("big", "small") for _ in
             range(150_000 if k == "big" else 40)]
    df = spark.createDataFrame(users, "aid string, type int, uid string")
    exact = {r.aid: r.users for r in aggregates.distinct_users(df).collect()}
    est = {r.aid: r.users for r in aggregates.approx_distinct_users(df).collect()}
    for k in exact:
        assert abs(est[k] - exact[k]) <= _bound(exact[k])
    assert abs(est["big"] - exact["big"]) / exact["big"] < 0.02


def test_bloom_counter_only_undercounts(spark, sf001):
    exact = {(r.aid, r.type): r.users for r in activity.users_per_activity(spark, sf001).collect()}
    got = {(r.aid, r.type): r.users for r in activity.bloom_users_per_activity(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert 0.98 * n - 1 <= got[k] <= n


def test_bloom_counter_matches_sequential_filter(spark):
    """The bit-ownership plan equals walking the filter record by record."""
    bits, hashes = bloom.filter_shape(200, 0.2)
    rnd = random.Random(11)
    recs = [("k", 1, f"u{rnd.randint(0, 400)}", i) for i in range(600)]
    df = spark.createDataFrame(recs, "aid string, type int, uid string, seq long")
    got = bloom.bloom_distinct_users(df, order=("seq",), expected=200, fpp=0.2).collect()[0].users
    positions = {r.uid: r.p for r in df.select("uid", F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.lit(hashes - 1)),
        lambda i: F.pmod(F.pmod(F.xxhash64("uid"), F.lit(bits))
                         + i.cast("bigint") * F.pmod(F.xxhash64("uid", F.lit("bloom-second-hash")),
                                                     F.lit(bits)), F.lit(bits)))).alias("p"))
        .distinct().collect()}
    seen, count = set(), 0
    for _, _, uid, _ in recs:
        if not all(p in seen for p in positions[uid]):
            count += 1
            seen.update(positions[uid])
    assert got == count
    assert count < len({u for _, _, u, _ in recs})  # the small filter does miss some users
