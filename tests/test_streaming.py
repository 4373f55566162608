"""Streams end equal to the batch jobs, across stops and restarts."""

import datetime as dt
import os
import tempfile

import pandas as pd

from panelcast.plans import features as feat
from panelcast.streaming import cards
from tests.compare import assert_same_rows, spark_rows
from tests.test_features import golden_tables


def stage(pdf: pd.DataFrame, folder: str, parts: int, start: int = 0) -> list[str]:
    """Write ``pdf`` as ``parts`` files in row order, with increasing modification times."""
    paths = []
    size = max(1, -(-len(pdf) // parts))
    for i in range(parts):
        chunk = pdf.iloc[i * size:(i + 1) * size]
        if chunk.empty:
            continue
        path = os.path.join(folder, f"part-{start + i:04d}.parquet")
        chunk.to_parquet(path, index=False, coerce_timestamps="us",
                         allow_truncated_timestamps=True)
        t = 1_700_000_000 + (start + i) * 10
        os.utime(path, (t, t))
        paths.append(path)
    return paths


def golden_stats_pdf(spark):
    stats, _ = golden_tables(spark)
    return stats.orderBy("updated_at").toPandas()


def test_card_stream_answers_each_request_once(spark):
    stats, games = golden_tables(spark)
    matrix = feat.build_features(stats, games, keep_source_order=True)
    from tests.test_trees import FIXTURE_NODES
    nodes = FIXTURE_NODES.assign(
        model_name="gbt_tuned",
        feature=FIXTURE_NODES.feature.map({"a": "receiving_yards_roll3",
                                           "b": "is_home"}.get))
    nodes["threshold"] = [30.0, None, 0.5, None, None]
    node_df = spark.createDataFrame(nodes.astype(object).where(nodes.notna(), None),
                                    "model_name string, tree_id int, node_id int, feature string,"
                                    " threshold double, left_child int, right_child int,"
                                    " cover double, value double, tree_weight double")
    t0 = dt.datetime(2026, 3, 1)
    # Invented requests: two retries and one name that matches nothing.
    reqs = pd.DataFrame([
        (1, t0, "A.Reed", 2025, 3, "ua"), (2, t0 + dt.timedelta(1), "A.Reed", 2025, 2, "ua"),
        (1, t0, "A.Reed", 2025, 3, "ua"), (3, t0 + dt.timedelta(2), "a.reed", 2025, 3, "ua"),
        (2, t0 + dt.timedelta(1), "A.Reed", 2025, 2, "ua")],
        columns=["request_id", "requested_at", "player_name", "season", "week", "user_agent"])
    src, out = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    table, ckpt = os.path.join(out, "cards"), os.path.join(out, "ckpt")
    stage(reqs.iloc[:2], src, 2)
    cards.serve_cards(spark, src, matrix, node_df, table, ckpt, max_files_per_trigger=1)
    stage(reqs.iloc[2:], src, 3, start=10)
    cards.serve_cards(spark, src, matrix, node_df, table, ckpt, max_files_per_trigger=1)
    got = cards.read_cards(spark, table)
    assert sorted(r["request_id"] for r in got.collect()) == [1, 2, 3]
    from panelcast.plans import app
    requests = spark.createDataFrame(reqs).dropDuplicates(["request_id"])
    want = app.game_cards(requests, matrix, node_df, warn=False).select(*cards.CARD_COLUMNS)
    assert_same_rows(spark_rows(got), spark_rows(want))
    found = {r["request_id"]: r for r in got.collect()}
    assert found[1]["found"] and found[1]["player_id"] == "P1"
    assert found[1]["matchup"] == "BBB (Away)"
    assert not found[3]["found"] and found[3]["predicted"] is None
