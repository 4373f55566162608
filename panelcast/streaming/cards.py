"""Serve game-card requests from a stream, answering each request id once.

``dropDuplicates`` on ``request_id`` keeps the ids already seen in the
checkpointed state store, so a retry arriving in a later batch, or after a
restart, is dropped. Each micro-batch's cards are written to their own
``batch_id`` folder with overwrite, so a batch replayed after a failure
rewrites the same answers instead of appending them twice. The state grows
with the number of distinct requests; on a cluster it belongs in the RocksDB
state store provider.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from panelcast.plans import app
from panelcast.schema import REQUEST_SCHEMA, cast_to
from panelcast.streaming.landing import feed_stream, source_schema

log = logging.getLogger(__name__)

CARD_COLUMNS = ["request_id", "found", "player_id", "season", "week", "predicted", "actual",
                "predicted_text", "actual_text", "matchup"]


def serve_cards(spark: SparkSession, source: str, matrix: DataFrame, nodes: DataFrame,
                table: str, checkpoint: str, model_name: str = app.SERVED_MODEL,
                max_files_per_trigger: int | None = None, wait: bool = True):
    requests = cast_to(feed_stream(spark, source, source_schema(spark, source),
                                   max_files_per_trigger), REQUEST_SCHEMA)
    fresh = requests.dropDuplicates(["request_id"])

    def answer(batch: DataFrame, batch_id: int) -> None:
        cards = app.game_cards(batch, matrix, nodes, model_name, warn=False)
        (cards.select(*CARD_COLUMNS).write.mode("overwrite")
         .parquet(f"{table}/batch_id={batch_id}"))
        log.info("answered card batch %d", batch_id)

    query = (fresh.writeStream.foreachBatch(answer)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    if wait:
        query.awaitTermination()
    return query


def read_cards(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*CARD_COLUMNS)
