"""Models are fitted on stored inputs, so the steps of a fit don't repeat the work before it.

All rows are made up for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from stageflow.operators import models, segments
from stageflow.operators.sessions import session_table
from stageflow.sources.events import type_events
from stageflow.sources.raw import RAW_SCHEMA

STAGES = ("Browse", "Add to Cart", "Checkout", "Purchase")


def _events(spark):
    rows = [(f"U{i}", f"s{i}", f"2026-02-{10 + i % 18} 10:0{n}:00", stage, ("Mobile", "Desktop")[i % 2], "North", "Email", ("Home", "Toys", "Books")[i % 3], "5", "No")
            for i in range(180) for n, stage in enumerate(STAGES[: 3 + (i % 5 < 2)])]
    return type_events(spark.createDataFrame(rows, RAW_SCHEMA))


def test_scoring_reads_the_sessions_once(spark):
    ev, read = _events(spark), spark.sparkContext.accumulator(0)

    def device(value):
        read.add(1)
        return value

    st = session_table(ev).withColumn("device", F.udf(device, "string")("device"))
    scored = models.checkout_abandonment_risk(st, ev)
    assert scored.count() == 50 and read.value == 180


def test_few_combinations_are_fitted_in_one_task(spark, monkeypatch):
    fit, partitions = segments.Pipeline.fit, []

    def counted(pipeline, rows):
        partitions.append(rows.rdd.getNumPartitions())
        return fit(pipeline, rows)

    monkeypatch.setattr(segments.Pipeline, "fit", counted)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")
    try:
        assert segments.conversion_drivers(session_table(_events(spark))).count() == 7
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    assert partitions == [1]
