"""Plan shape: decoding stays in the JVM, filters reach the scan, numbering never funnels data rows."""

from __future__ import annotations

from logstrand.plans import ingest, jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_avro_decoding_runs_no_python(spark, sf001):
    for df in (ingest.framed_topic_quarantine(spark, sf001), ingest.decoded_triples(spark, sf001)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_offset_range_reaches_the_scan(spark, sf001):
    text = plan_text(jobs.replay_from_offsets(spark, sf001))
    assert "PushedFilters: [IsNotNull(offset), GreaterThanOrEqual(offset,2000), LessThan(offset,20000)]" in text


def test_reports_read_only_the_columns_they_use(spark, sf001):
    from logstrand.plans import audits

    text = plan_text(audits.late_record_report(spark, sf001))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,timestamp:timestamp>" in text
    text = plan_text(jobs.sequence_number(spark, sf001))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint>" in text


def test_numbering_moves_no_data_rows_through_one_partition(spark, sf001):
    df = jobs.sequence_number(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The only single-partition step is the per-bucket count table, which is
    # broadcast; data rows are exchanged by bucket.
    assert "BroadcastExchange" in plan or "BroadcastHashJoin" in plan
    assert "hashpartitioning(_ord_bucket" in plan


def test_numbering_reads_its_input_twice(spark, tmp_path):
    from logstrand.operators.ordering import number_rows

    spark.range(1000).selectExpr("id as offset", "id % 3 as p").write.parquet(str(tmp_path / "rows"))
    df = number_rows(spark.read.parquet(str(tmp_path / "rows")), ["offset", "p"])
    df.collect()
    plan = plan_text(df).split("Initial Plan")[0]
    # Once to count and once to number; the counts are shuffled once for both their uses.
    assert plan.count("FileScan parquet") == 2 and "ReusedExchange" in plan
