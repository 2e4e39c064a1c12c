"""Approximate reports against exact answers, and the quarantine summary against its parts, at sf0.01."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from logstrand.functions.binary import hour_start
from logstrand.plans import audits, jobs
from logstrand.sources.topics import distinct_records, read_all_topics


def test_distinct_keys_estimates_are_within_bounds(spark, sf001):
    recs = distinct_records(read_all_topics(spark, sf001)).filter(F.col("key").isNotNull())
    exact = {
        (r.topic, r.hour): r.n
        for r in recs.groupBy("topic", hour_start("timestamp").alias("hour")).agg(F.countDistinct("key").alias("n")).collect()
    }
    est = {(r.topic, r.hour): r.distinct_keys for r in audits.approx_distinct_keys_per_hour(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - n) <= max(2, 0.05 * n) for k, n in exact.items())


def test_value_size_quantiles_meet_rank_error(spark, sf001):
    recs = distinct_records(read_all_topics(spark, sf001)).filter(F.col("value").isNotNull())
    sizes = {}
    for r in recs.select("topic", F.octet_length("value").alias("n")).collect():
        sizes.setdefault(r.topic, []).append(r.n)
    for r in audits.approx_value_size_quantiles(spark, sf001).collect():
        xs = sorted(sizes[r.topic])
        assert r.records == len(xs) and r.max_bytes == xs[-1]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            at_most = bisect.bisect_right(xs, v) / len(xs)
            at_least = (len(xs) - bisect.bisect_left(xs, v)) / len(xs)
            assert at_most >= q - 0.01 and at_least >= 1 - q - 0.01


def test_heavy_hitters_meet_bounds(spark, sf001):
    recs = distinct_records(read_all_topics(spark, sf001))
    totals = {r.topic: r.n for r in recs.groupBy("topic").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = {
        (r.topic, bytes(r.key)): r.n
        for r in recs.filter(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    got = {(r.topic, bytes(r.key)): r.est_records for r in audits.approx_heavy_hitter_keys(spark, sf001).collect()}
    for (topic, key), f in counts.items():
        n = totals[topic]
        if f >= 0.01 * n:
            assert (topic, key) in got and abs(got[(topic, key)] - f) <= 0.005 * n
        if f < 0.005 * n:
            assert (topic, key) not in got


def test_quarantine_summary_adds_up_to_the_dead_letters(spark, sf001):
    summary = audits.quarantine_summary(spark, sf001)
    per = {r.topic: r.n for r in summary.groupBy("topic").agg(F.sum("records").alias("n")).collect()}
    assert per["crm.accounts.cdc"] == jobs.bad_record_quarantine(spark, sf001).count()
