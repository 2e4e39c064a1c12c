"""Consumer groups: reading from committed positions, storing new ones, and rerunning."""

from __future__ import annotations

from logstrand.plans import jobs
from tests.helpers import COMMITS_DDL, topic_df, ts

TOPIC = "jdbc.accounts.rows"


def records(spark, offsets_by_partition):
    # Made-up account rows for the test.
    rows = [
        (b"acct-1", f"id={o}".encode(), TOPIC, p, o, ts(o))
        for p, offsets in offsets_by_partition.items()
        for o in offsets
    ]
    return topic_df(spark, rows)


def test_group_resumes_and_a_rerun_reads_nothing_new(spark, tmp_path):
    commits = spark.createDataFrame(
        [
            ("g", TOPIC, 0, 20, ts(1), None),
            ("g", TOPIC, 0, 5, ts(2), "reset"),
            ("g", TOPIC, 0, 5, ts(2), "reset"),
            ("g", TOPIC, 1, 12, ts(1), None),
            ("other", TOPIC, 2, 0, ts(1), None),
        ],
        COMMITS_DDL,
    )
    state = str(tmp_path / "positions")
    first = records(spark, {0: [3, 5, 9], 1: [10, 12, 15], 2: [1, 2]})
    got = sorted((r.partition, r.offset) for r in jobs.consume_group(spark, first, commits, "g", TOPIC, state).collect())
    # Partition 0 starts at the reset position 5, partition 1 at 12; partition 2 was never committed by g.
    assert got == [(0, 5), (0, 9), (1, 12), (1, 15)]
    assert jobs.consume_group(spark, first, commits, "g", TOPIC, state).count() == 0
    more = records(spark, {0: [3, 5, 9, 11], 1: [10, 12, 15], 2: [1, 2, 3]})
    got = sorted((r.partition, r.offset) for r in jobs.consume_group(spark, more, commits, "g", TOPIC, state).collect())
    # Partition 2 was at its end on the first run, so its new record is read now.
    assert got == [(0, 11), (2, 3)]


def test_a_later_reset_decides_over_the_stored_position(spark, tmp_path):
    state, recs = str(tmp_path / "positions"), records(spark, {0: [1, 2, 3], 1: [1, 2]})
    row = lambda partition, offset, at: ("g", TOPIC, partition, offset, ts(at), None)

    def read(*commits):
        found = jobs.consume_group(spark, recs, spark.createDataFrame([*commits], COMMITS_DDL), "g", TOPIC, state)
        return sorted((r.partition, r.offset) for r in found.collect())

    assert read(row(0, 2, 1)) == [(0, 2), (0, 3)]
    assert read(row(0, 2, 1)) == []
    assert read(row(0, 2, 1), row(0, 1, 2)) == [(0, 1), (0, 2), (0, 3)]
    assert read(row(0, 2, 1), row(0, 1, 2)) == []
    assert read(row(0, 2, 1), row(0, 1, 2), row(1, 2, 1)) == [(1, 2)]
