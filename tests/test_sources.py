"""Landing: schema checks before any write, reruns replace, values kept as delivered."""

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelcast.plans.features import write_matrix
from panelcast.schema import SchemaError
from panelcast.sources.schedules import ingest_schedules, load_schedules
from panelcast.sources.stats import ingest_stats, load_stats


def test_stats_ingest_keeps_rows_and_reruns_replace(spark, data_root):
    src = os.path.join(data_root, "odd", "weekly_stats.parquet")
    table = os.path.join(tempfile.mkdtemp(prefix="run-"), "stats")
    first = ingest_stats(spark, src, table).count()
    second = ingest_stats(spark, src, table).count()
    raw = spark.read.parquet(src).where(F.col("season").between(2020, 2025)).count()
    assert first == second == raw
    landed = spark.read.parquet(table)
    nan_landed = landed.where(F.isnan("receiving_yards")).count()
    nan_raw = (spark.read.parquet(src).where(F.col("season").between(2020, 2025))
               .where(F.isnan("receiving_yards")).count())
    assert nan_landed == nan_raw
    clean = load_stats(spark, table, landed=True)
    assert clean.where(F.isnan("receiving_yards")).count() == 0
    assert clean.count() == raw


def test_missing_required_column_fails_before_writing(spark, data_root):
    src = os.path.join(data_root, "sf0.001", "weekly_stats.parquet")
    folder = tempfile.mkdtemp(prefix="run-")
    broken = os.path.join(folder, "broken.parquet")
    spark.read.parquet(src).drop("wopr").write.parquet(broken)
    table = os.path.join(folder, "stats")
    with pytest.raises(SchemaError, match="wopr"):
        ingest_stats(spark, broken, table)
    assert not os.path.exists(table)
    bad_type = os.path.join(folder, "bad_type.parquet")
    spark.read.parquet(src).withColumn("season", F.col("updated_at")).write.parquet(bad_type)
    with pytest.raises(SchemaError, match="season"):
        ingest_stats(spark, bad_type, table)


def test_schedules_ingest_keeps_duplicates_and_order(spark, data_root):
    src = os.path.join(data_root, "odd", "schedules.parquet")
    table = os.path.join(tempfile.mkdtemp(prefix="run-"), "schedules")
    landed = ingest_schedules(spark, src, table)
    raw = spark.read.parquet(src).where(F.col("season").between(2020, 2025))
    assert landed.count() == raw.count()
    assert (sorted(r[0] for r in landed.select("game_order").collect())
            == sorted(r[0] for r in raw.select("game_order").collect()))
    clean = load_schedules(spark, table, landed=True)
    lines = [r[0] for r in clean.select("total_line").collect()]
    assert not any(isinstance(v, float) and math.isnan(v) for v in lines)


def _write_plans(spark, do):
    """The physical plans of the statements that write files while ``do`` runs."""
    store, bus = spark._jsparkSession.sharedState().statusStore(), spark._jsc.sc().listenerBus()
    bus.waitUntilEmpty()
    before = store.executionsCount()
    do()
    bus.waitUntilEmpty()
    new = store.executionsList(before, 100)
    plans = [new.apply(i).physicalPlanDescription() for i in range(new.size())]
    return [p for p in plans if "WriteFiles" in p]
