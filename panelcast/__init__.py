"""panelcast: forecasting player performance from game-by-game tables on Spark.

Builds lagged rolling and expanding features over an entity-by-time panel,
adds opponent strength and schedule context, splits by season, fits and scores
baseline, ridge and boosted-tree models, and explains predictions with exact
path-dependent Shapley values, all as DataFrame and MLlib jobs.
"""

__version__ = "0.1.0"
