"""The stored matrix follows its source tables; fits don't depend on the row count."""

import os
import shutil

from panelcast import jobs
from panelcast.plans.features import drop_reasons


def test_changed_source_gives_a_new_matrix_and_same_source_none(spark, data_root, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("weekly_stats", "schedules"):
        shutil.copy(os.path.join(data_root, "sf0.001", f"{name}.parquet"), folder / f"{name}.parquet")
    first = jobs.stored_matrix(spark, str(folder))
    rows, files = first.count(), set(first.inputFiles())
    assert set(jobs.stored_matrix(spark, str(folder)).inputFiles()) == files
    half = spark.read.parquet(str(folder / "weekly_stats.parquet")).where("season >= 2023")
    half.write.parquet(str(tmp_path / "half"))
    (folder / "weekly_stats.parquet").unlink()
    shutil.copytree(tmp_path / "half", folder / "weekly_stats.parquet")
    assert 0 < jobs.stored_matrix(spark, str(folder)).count() < rows
    assert first.count() == rows


def test_drop_reasons_are_the_same_with_split_players(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    tables = jobs.stats_table(spark, folder), jobs.schedules_table(spark, folder)
    plain = sorted(map(tuple, drop_reasons(*tables).collect()))
    assert plain == sorted(map(tuple, drop_reasons(*tables, hot_threshold=20).collect()))


def test_empty_matrix_counts_zero(spark, data_root):
    from panelcast.plans.evaluation import report_measures
    empty = jobs.stored_matrix(spark, os.path.join(data_root, "sf0.001")).limit(0)
    values = {r.measure: r.value for r in report_measures(empty).collect()}
    assert values["train_rows"] == values["test_rows"] == 0
