"""Holdout summaries built on the long prediction table."""

import numpy as np
import pandas as pd
import pytest

from panelcast.plans.scoring import model_comparison, residuals_by_decile


def test_residual_deciles_add_up(spark):
    rng = np.random.default_rng(2)
    n = 400
    pdf = pd.concat([pd.DataFrame({"model": m, "prediction": rng.normal(40, 15, n),
                                   "receiving_yards": rng.normal(40, 20, n)})
                     for m in ("baseline", "ridge")], ignore_index=True)
    preds = spark.createDataFrame(pdf)
    deciles = residuals_by_decile(preds).toPandas()
    overall = {r["model"]: r for r in model_comparison(preds).collect()}
    for model, group in deciles.groupby("model"):
        assert group.n.sum() == n
        assert sorted(group.decile) == list(range(1, 11))
        assert group.n.min() >= 0.07 * n
        mae = (group.n * group.mae).sum() / n
        assert mae == pytest.approx(overall[model]["mae"])
        sub = pdf[pdf.model == model]
        assert (group.n * group.mean_residual).sum() / n == pytest.approx(
            (sub.receiving_yards - sub.prediction).mean())
        assert list(group.sort_values("decile").mean_prediction) == sorted(group.mean_prediction)
