"""Physical-plan properties that keep the jobs scalable."""

import os

from pyspark.sql import functions as F

from nodepulse.config import checked_broadcast
from nodepulse.functions import lines
from nodepulse.operators import aggregates, enrich
from nodepulse.plans import batch, jobs
from nodepulse.sources import logs
from nodepulse.streaming import seen


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_size_check_falls_back_to_a_shuffle_join(spark, sf001):
    samples = jobs.parse_metric_lines(spark, sf001)
    nodes = jobs.node_dimension(spark, sf001)
    small = enrich.join_node_group(samples, nodes, checked_broadcast(nodes, max_rows=10_000))
    over = checked_broadcast(nodes, max_rows=1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = enrich.join_node_group(samples, nodes, over)
        assert "SortMergeJoin" in plan_of(big) and "BroadcastHashJoin" not in plan_of(big)
        assert "BroadcastHashJoin" in plan_of(small)
        assert big.exceptAll(small).count() == 0 and small.exceptAll(big).count() == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_hot_node_is_combined_before_the_shuffle(spark, sf001):
    metric = logs.read_table(spark, sf001, "metric_messages")
    # Made-up skew: every message re-sent from one node, to make it the hottest key.
    hot = metric.withColumn("value", F.concat(F.lit(b"gwcore-001."), F.col("value")))
    dims = batch.load_dimensions(logs.read_table(spark, sf001, "spec_messages"))
    filled = enrich.fill_unassigned(enrich.project_enriched(lines.parse_metric_lines(hot), dims.nodes, dims.slots))
    plan = plan_of(aggregates.hourly_stats(filled))
    head = plan.split("Exchange hashpartitioning(hour_label")[1]
    assert "partial_min" in head and "partial_count" in head


def test_no_nested_loops_or_python_in_batch_jobs(spark, sf001):
    for job in (jobs.hourly_stats, jobs.batch_view_backfill, jobs.point_in_time_enrichment, jobs.hourly_gaps,
                jobs.sample_cadence, jobs.serve_lookup_requests, jobs.node_hour_anomalies):
        p = plan_of(job(spark, sf001))
        for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in p, (job.__name__, bad)


def test_scans_read_only_needed_columns(spark, sf001):
    p = plan_of(jobs.hourly_stats(spark, sf001))
    assert "ReadSchema: struct<message_id:bigint,value:binary>" in p
    assert os.path.basename(sf001) in p


def test_offsets_become_ranges_without_gathering_messages_in_one_task(spark):
    gaps = {64, 127, 128, 500, *range(1000, 1100)}
    offsets = [x for x in range(3000) if x not in gaps] + [5, 5, 1 << 40]
    messages = spark.createDataFrame([("metrics", 0, x) for x in reversed(offsets)], "topic string, kafka_partition int, kafka_offset bigint")
    ranges = seen.joined_ranges(seen.offset_ranges(messages))
    assert "Coalesce 1" not in plan_of(ranges)
    found = sorted((r["first"], r["last"]) for r in ranges.collect())
    assert found == [(0, 63), (65, 126), (129, 499), (501, 999), (1100, 2999), (1 << 40, 1 << 40)]
