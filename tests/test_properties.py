"""Properties of the history windows against a brute-force definition."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelcast.operators import history as hist
from panelcast.schema import STATS_SCHEMA, cast_to

METRICS = hist.ROLLED_METRICS
value = st.one_of(st.none(), st.floats(-50, 200, allow_nan=False, width=32))
row = st.tuples(st.sampled_from(["P1", "P2", "P3"]), st.integers(2020, 2022),
                st.one_of(st.none(), st.integers(1, 4)), st.integers(0, 3),
                value, value, value)


def brute_force(rows):
    """Features straight from the definition: mean of present values among earlier rows."""
    out = {}
    by_player = {}
    for r in rows:
        by_player.setdefault(r["player_id"], []).append(r)
    for rs in by_player.values():
        rs.sort(key=lambda r: (r["season"], math.inf if r["week"] is None else r["week"],
                               r["updated_at"], r["receiving_yards"] is None,
                               r["receiving_yards"] or 0))
        for i, r in enumerate(rs):
            feats = {}
            for m in METRICS:
                for k in (3, 5):
                    vals = [p[m] for p in rs[max(0, i - k):i] if p[m] is not None]
                    feats[f"{m}_roll{k}"] = sum(vals) / len(vals) if vals else None
            for name, m in hist.EXPANDING.items():
                vals = [p[m] for p in rs[:i] if p[m] is not None]
                feats[name] = sum(vals) / len(vals) if vals else None
            out[r["rid"]] = feats
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(row, min_size=1, max_size=25))
def test_rolling_history_matches_definition(spark, rows):
    t0 = dt.datetime(2026, 1, 1)
    records = []
    for rid, (pid, season, week, hours, yards, share, epa) in enumerate(rows):
        records.append({"rid": rid, "player_id": pid, "season": season, "week": week,
                        "updated_at": t0 + dt.timedelta(hours=hours + 10 * rid),
                        "receiving_yards": yards, "targets": rid % 4, "receptions": rid % 3,
                        "target_share": share, "wopr": share, "receiving_epa": epa,
                        "team": "T", "opponent_team": "O"})
    df = cast_to(spark.createDataFrame(records, "rid int, player_id string, season int, "
                                       "week int, updated_at timestamp, receiving_yards double, "
                                       "targets int, receptions int, target_share double, "
                                       "wopr double, receiving_epa double, team string, "
                                       "opponent_team string"), STATS_SCHEMA, keep_extra=True)
    got = {r["rid"]: r.asDict() for r in hist.rolling_history(df).collect()}
    split = {r["rid"]: r.asDict() for r in hist.rolling_history(df, hot_threshold=2).collect()}
    want = brute_force(records)
    assert set(got) == set(want) == set(split)
    for rid, feats in want.items():
        for name, v in feats.items():
            for source in (got, split):
                g = source[rid][name]
                if v is None:
                    assert g is None, (rid, name)
                else:
                    assert abs(g - v) <= 1e-6 * max(1.0, abs(v)), (rid, name, g, v)
