"""Random, evenly filled training shards by a two-pass external shuffle.

Pass one scatters the rows, texts included, over buckets with a seeded hash, so
each bucket fits in a task's memory at any input size. Pass two shuffles each
bucket (``shuffle`` is Spark's Fisher-Yates) and numbers it from the rows in
earlier buckets. Consecutive positions go to consecutive shards: shard sizes
differ by one row at most.

Defined results: a null text has no bytes (size 1, checksum 0); rows with
equal ids or equal texts each get their own slot, and so do rows without an id;
an empty table gives empty shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_ROWS = 2_000
BUCKET_BYTES = 1 << 24
BUCKETS_PER_SPAN = 4_096
BUCKETS_PER_TASK = 16


def _measures(text: Column) -> tuple[Column, Column]:
    """A text's size and checksum."""
    raw = F.coalesce(text, F.lit("")).cast("binary")
    return (F.octet_length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32")


def shard_documents(docs: DataFrame, shards: int = 16, seed: int = 17, doc_id: str = "doc_id",
                    text: str = "text", bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """The documents with their ``shard`` and ``slot``; slots are gapless.

    Columns of ``docs`` with these names are replaced. No column may hold maps.
    """
    rows = docs.drop(*[c for c in docs.columns if c.lower() in ("shard", "slot")])
    size, checksum = _measures(F.col(text))
    count, volume = docs.agg(F.count(F.lit(1)), F.sum(size)).first()
    buckets = max(1, -(-count // bucket_rows), -(-(volume or 0) // BUCKET_BYTES))
    scattered = rows.select(F.struct(
        F.col(doc_id).alias("doc_id"), size, checksum, F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
    ).alias("record")).withColumn("bucket", F.pmod(
        F.xxhash64("record.doc_id", "record.text_crc32", F.lit(seed)), F.lit(buckets)))
    # Spark's shuffle draws from one stream for each partition. A fixed number of partitions,
    # buckets in order and sorted records give a repeated task the same draws again.
    tasks = min(buckets, max(buckets // BUCKETS_PER_TASK, int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    shuffled = scattered.repartition(tasks, "bucket").groupBy("bucket").agg(
        F.array_sort(F.collect_list("record")).alias("records")
    ).sortWithinPartitions("bucket").select("bucket", F.shuffle("records", seed).alias("records"))
    drawn = shuffled.join(_offsets(scattered), "bucket").select(
        "first", F.posexplode("records").alias("at", "r"))
    position = F.col("first") + F.col("at")
    return drawn.select(
        "r.row.*", F.pmod(position, F.lit(shards)).cast("int").alias("shard"),
        F.floor(position / shards).cast("long").alias("slot"))


def plan_shards(docs: DataFrame, shards: int = 16, seed: int = 17, doc_id: str = "doc_id",
                text: str = "text", bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of the sharded documents, measured where they are."""
    return shard_documents(docs.select(doc_id, text), shards, seed, doc_id, text, bucket_rows).select(
        F.col(doc_id).alias("doc_id"), *_measures(F.col(text)), "shard", "slot")


def _offsets(scattered: DataFrame) -> DataFrame:
    """Rows before each bucket, summed within spans of buckets and then over spans."""
    counts = scattered.groupBy("bucket").count().withColumn(
        "span", F.floor(F.col("bucket") / BUCKETS_PER_SPAN))
    within = Window.partitionBy("span").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    spans = counts.groupBy("span").agg(F.sum("count").alias("rows")).select(
        "span", F.coalesce(F.sum("rows").over(Window.orderBy("span").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    return counts.withColumn("inside", F.coalesce(F.sum("count").over(within), F.lit(0))).join(
        spans, "span").select("bucket", (F.col("base") + F.col("inside")).alias("first"))


def write_shards(docs: DataFrame, path: str, shards: int = 16, seed: int = 17,
                 doc_id: str = "doc_id", text: str = "text", slots_per_file: int = 100_000) -> None:
    """Write the documents as ``shard=N`` folders of files in slot order.

    Each task writes one stretch of slots of one shard, so no task holds a whole shard.
    """
    (shard_documents(docs, shards, seed, doc_id, text)
     .withColumn("stretch", F.floor(F.col("slot") / slots_per_file))
     .repartition("shard", "stretch").sortWithinPartitions("shard", "slot").drop("stretch")
     .write.partitionBy("shard").parquet(path))
