"""Shared landing logic: validate, keep a season range, write season partitions."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.schema import cast_to, check_columns

log = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a dataset folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


OPEN_SEASONS = 32


@contextmanager
def rows_as_they_come(spark: SparkSession) -> Iterator[None]:
    """Write season partitions without sorting each task's rows by season first.

    A task keeps one file open for each of up to ``OPEN_SEASONS`` seasons instead, so its
    memory doesn't grow with its rows. A stream's batches are written so while this lasts.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key, None)
    spark.conf.set(key, OPEN_SEASONS)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def land_seasons(raw: DataFrame, schema: list[tuple[str, T.DataType]], required: list[str],
                 path: str, seasons, name: str) -> int:
    """Write the rows of ``seasons`` partitioned by season, replacing the old copy.

    Values are carried unchanged (NaN stays NaN, repeats stay repeated); listed
    columns are cast to their table types and extra columns ride along. The
    check runs before anything is written, so a bad input leaves the old table.
    Rows are written from the scan's own partitioning (no shuffle), each task
    writing files for the seasons it holds.
    """
    check_columns(raw, schema, required)
    landed = (cast_to(raw, schema, nan_to_null=False, keep_extra=True)
              .where(F.col("season").isin(list(seasons))))
    with rows_as_they_come(raw.sparkSession):
        (landed.write.mode("overwrite").option("maxRecordsPerFile", 2_000_000)
         .partitionBy("season").parquet(path))
    count = read_landed(raw.sparkSession, path, schema).count()
    log.info("landed %s: %d rows at %s", name, count, path)
    return count


def read_landed(spark: SparkSession, path: str,
                schema: list[tuple[str, T.DataType]]) -> DataFrame:
    """Read a season-partitioned table back in table column order."""
    df = spark.read.option("basePath", path).parquet(path)
    names = [n for n, _ in schema]
    extra = [c for c in df.columns if c not in names]
    return cast_to(df, schema, keep_extra=False).select(*names, *extra)


# Bumped when the stored tables' own logic changes, so older versions are not reused.
TABLE_RECIPE = "matrix-v1"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def source_state(spark: SparkSession, *paths: str) -> str:
    """A short name for the present state of some tables: their files, sizes and times."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = [TABLE_RECIPE]
    for path in paths:
        root = jvm.org.apache.hadoop.fs.Path(path)
        files = root.getFileSystem(conf).listFiles(root, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:16]


def finished_version(spark: SparkSession, root: str, state: str) -> str | None:
    """The newest finished version of a stored table for a state of its sources."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root}/{state}-*/_SUCCESS")
    found = pattern.getFileSystem(conf).globStatus(pattern) or []
    newest = max(found, key=lambda f: f.getModificationTime(), default=None)
    return str(newest.getPath().getParent()) if newest is not None else None


def new_version(root: str, state: str) -> str:
    """A folder for one more version; its ``_SUCCESS`` file makes it count."""
    return f"{root}/{state}-{uuid.uuid4().hex[:8]}"
