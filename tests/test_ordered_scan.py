"""The split scan for hot entities gives exactly the single-window results."""

import os

from pyspark.sql import functions as F

from panelcast.operators import history as hist
from panelcast.operators.ordered_scan import split_scan
from panelcast.plans import features as feat
from panelcast import jobs
from tests.compare import assert_same_rows, spark_rows

KEYS = ["player_id", "season", "week", "team", "updated_at"]


def test_split_history_equals_single_window(spark, data_root):
    cohort = jobs.cohort_rows(spark, os.path.join(data_root, "sf0.01"))
    cols = KEYS + hist.history_columns()
    plain = hist.rolling_history(cohort).select(*cols)
    # Every player with more than 40 rows is split into pieces of 40 rows.
    split = hist.rolling_history(cohort, hot_threshold=40).select(*cols)
    assert_same_rows(spark_rows(split), spark_rows(plain))


def test_split_scan_index_and_lag(spark, data_root):
    cohort = jobs.cohort_rows(spark, os.path.join(data_root, "odd"))
    keyed = cohort.where(F.col("player_id").isNotNull())
    order = hist.chronological_order()
    scanned = split_scan(keyed, hist.ROLLED_METRICS, (3, 5), hist.EXPANDING, "player_id",
                         order, rows_per_piece=25, extra_outputs=True)
    lag_cols = [f"prev_{m}" for m in hist.ROLLED_METRICS]
    want_idx = hist.game_index(cohort).select(*KEYS, "game_index")
    want_lag = hist.previous_values(cohort).select(*KEYS, *lag_cols)
    # Rows tied on every ordering column are exact repeats, so compare multisets.
    assert_same_rows(spark_rows(scanned.select(*KEYS, "game_index")), spark_rows(want_idx))
    assert_same_rows(spark_rows(scanned.select(*KEYS, *lag_cols)), spark_rows(want_lag))


def test_feature_matrix_with_hot_split(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    stats, schedules = jobs.stats_table(spark, d), jobs.schedules_table(spark, d)
    plain = feat.build_features(stats, schedules)
    split = feat.build_features(stats, schedules, hot_threshold=500)
    assert_same_rows(spark_rows(split), spark_rows(plain))


def test_carried_history_equals_full_windows(spark, data_root):
    from panelcast.operators.ordered_scan import advance_carry, carried_history
    cohort = jobs.cohort_rows(spark, os.path.join(data_root, "odd"))
    keyed = cohort.where(F.col("player_id").isNotNull())
    order = hist.chronological_order()
    args = (hist.ROLLED_METRICS, (3, 5), hist.EXPANDING, "player_id", order)
    # Carry through 2021 built in two steps, then history of 2022 onward.
    newest = (*args[:-1], hist.newest_first())
    carry = advance_carry(keyed.where("season <= 2020"), None, *newest)
    carry = advance_carry(keyed.where("season = 2021"), carry, *newest)
    plan = carry._jdf.queryExecution().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    got = carried_history(keyed.where("season >= 2022"), carry, *args)
    cols = KEYS + hist.history_columns()
    want = hist.rolling_history(cohort).where("season >= 2022")
    assert_same_rows(spark_rows(got.select(*cols)), spark_rows(want.select(*cols)))
    fresh = carried_history(keyed.where("season <= 2021"), None, *args)
    assert_same_rows(spark_rows(fresh.select(*cols)),
                     spark_rows(hist.rolling_history(cohort).where("season <= 2021")
                                .select(*cols)))


def test_split_scan_from_a_carry_equals_full_windows(spark, data_root):
    from panelcast.operators.ordered_scan import advance_carry
    cohort = jobs.cohort_rows(spark, os.path.join(data_root, "sf0.01"))
    keyed = cohort.where(F.col("player_id").isNotNull())
    order = hist.chronological_order()
    args = (hist.ROLLED_METRICS, (3, 5), hist.EXPANDING, "player_id", order)
    carry = advance_carry(keyed.where("season <= 2022"), None, *args[:-1], hist.newest_first())
    later = cohort.where("season >= 2023")
    got = feat.continued_history(later, carry, hot_threshold=30)
    cols = KEYS + hist.history_columns()
    want = hist.rolling_history(cohort, keep_unkeyed=True).where("season >= 2023")
    assert_same_rows(spark_rows(got.select(*cols)), spark_rows(want.select(*cols)))
