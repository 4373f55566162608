"""Where jobs keep the tables, models and stream state they write.

Every job that lands a table, saves a model or records stream progress writes
under one shared root that all executors can reach. The root comes from the
session: ``spark.panelcast.workspace`` when set, else ``spark.checkpoint.dir``
(the cluster's shared checkpoint folder). The same root also serves
``DataFrame.checkpoint()`` for cutting long lineages.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "spark.panelcast.workspace"
# Bumped when a stream's output logic changes: a stream resumed on state written
# by different logic would keep the old rows.
STREAM_LAYOUT = "v3"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if not value:
        value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session; registers it with Spark."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, CHECKPOINT_CONF)
    if not configured:
        raise RuntimeError(
            f"no shared folder configured: set {CHECKPOINT_CONF} (or {WORKSPACE_CONF})")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def workspace_root(spark: SparkSession) -> str:
    root = _conf(spark, WORKSPACE_CONF)
    if root:
        return root
    configured = _conf(spark, CHECKPOINT_CONF) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            f"no shared folder configured: set {WORKSPACE_CONF} or {CHECKPOINT_CONF}")
    return posixpath.join(configured, "panelcast")


@dataclass(frozen=True)
class Workspace:
    """Paths of one dataset's landed tables, models and stream state."""

    root: str

    @classmethod
    def for_dataset(cls, spark: SparkSession, data_dir: str) -> "Workspace":
        """One workspace per input dataset, so datasets never overwrite each other."""
        norm = os.path.normpath(str(data_dir))
        tag = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:12]
        base = os.path.basename(norm) or "data"
        return cls(posixpath.join(workspace_root(spark), f"{base}-{tag}"))

    def path(self, *parts: str) -> str:
        return posixpath.join(self.root, *parts)

    # Landed raw tables.
    @property
    def stats_table(self) -> str:
        return self.path("tables", "weekly_stats")

    @property
    def schedules_table(self) -> str:
        return self.path("tables", "schedules")

    def matrix_table(self, variant: str = "feature_matrix") -> str:
        return self.path("tables", variant)

    @property
    def run_table(self) -> str:
        return self.path("tables", "training_runs")

    @property
    def trials_table(self) -> str:
        return self.path("tables", "search_trials")

    def model_path(self, name: str) -> str:
        return self.path("models", name)

    def stream_path(self, name: str, part: str) -> str:
        return self.path("streams", f"{name}-{STREAM_LAYOUT}", part)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage with a reliable checkpoint in the shared folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
