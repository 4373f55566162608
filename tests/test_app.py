"""Game cards, waterfall steps and the app's selectors on the golden panel."""

import pandas as pd
import pytest

from panelcast.plans import app, features as feat
from tests.test_features import golden_tables
from tests.test_trees import FIXTURE_NODES

NODE_SCHEMA = ("model_name string, tree_id int, node_id int, feature string, threshold double,"
               " left_child int, right_child int, cover double, value double, tree_weight double")


def served_nodes(spark):
    nodes = FIXTURE_NODES.assign(
        model_name="gbt_tuned",
        feature=FIXTURE_NODES.feature.map({"a": "receiving_yards_roll3",
                                           "b": "is_home"}.get),
        threshold=[30.0, None, 0.5, None, None])
    return spark.createDataFrame(nodes.astype(object).where(nodes.notna(), None), NODE_SCHEMA)


def requests_frame(spark, rows):
    return spark.createDataFrame(pd.DataFrame(
        rows, columns=["request_id", "player_name", "season", "week"]).assign(
        requested_at=pd.Timestamp("2026-03-01"), user_agent="test"))


def test_cards_pick_smallest_id_and_round_half_even(spark):
    stats, games = golden_tables(spark)
    matrix = feat.build_features(stats, games, keep_source_order=True)
    nodes = served_nodes(spark)
    # Invented requests: a namesake week, a miss, a null week.
    reqs = requests_frame(spark, [(1, "A.Reed", 2025, 3), (2, "B.Cole", 2025, 1),
                                  (3, "A.Reed", 2025, None)])
    cards = {r["request_id"]: r for r in app.game_cards(reqs, matrix, nodes).collect()}
    assert cards[1]["found"] and cards[1]["player_id"] == "P1"
    assert cards[1]["actual"] == 50.0 and cards[1]["actual_text"] == "50"
    # roll3 = 50 > 30 and is_home = 0, so the card predicts leaf value 20.
    assert cards[1]["predicted"] == pytest.approx(20.0)
    assert not cards[2]["found"] and cards[2]["matchup"] is None
    assert not cards[3]["found"]
    rows = app.drilldown(reqs, matrix).collect()
    assert sorted(r["player_id"] for r in rows) == ["P1", "P2"]


def test_selectors(spark):
    stats, games = golden_tables(spark)
    matrix = feat.build_features(stats, games)
    names = app.player_names(matrix).orderBy("position").collect()
    assert [r["player_name"] for r in names] == ["A.Reed"]
    seasons = app.seasons_desc(matrix).collect()[0]["seasons"]
    assert seasons == [2025, 2024]
    weeks = {r["season"]: r["weeks"] for r in app.season_weeks(matrix).collect()}
    assert weeks == {2024: [2], 2025: [1, 2, 3]}


def test_season_report_counts_explained_rows(spark, data_root):
    import os
    from panelcast import jobs
    data = os.path.join(data_root, "sf0.001")
    report = jobs.season_attribution_report(spark, data).collect()
    matrix_rows = jobs.stored_matrix(spark, data).where("season = 2024").count()
    assert len(report) == 16
    assert {r["n_rows"] for r in report} == {matrix_rows}
    assert sorted(r["rank"] for r in report) == list(range(1, 17))
