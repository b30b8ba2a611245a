"""Start checkpointed streaming queries that process micro-batches with `foreachBatch`."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from txnrisk.runtime import session_settings
from txnrisk.sources.folder_table import KeyedTable

# With low-cardinality keys, partial aggregation leaves little to shuffle, so few state stores are needed.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "2"}

# State that grows with event volume is kept on disk in RocksDB, and each batch uploads only its changelog.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for progress reports would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Queries that start concurrently must not copy or restore each other's session settings.
_STREAM_START_LOCK = Lock()


@dataclass(frozen=True)
class Run:
    """Checkpoint, trigger and state partitioning options for a streaming query.

    `checkpoint` must be unique to this query and on storage shared by all executors. A query stops after
    processing the available data unless it is `continuous`, in which case it triggers at most once every
    `interval_seconds`; longer intervals produce fewer, larger files.
    `state_partitions` overrides the query's number of state partitions, and only takes effect on its first start.
    """

    checkpoint: str
    continuous: bool = False
    interval_seconds: int = 0
    state_partitions: int | None = None


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. `id` and `name` are stable across replays, and `name` is unique across queries."""

    rows: DataFrame
    id: int
    name: str


def start_stream(
    stream_df: DataFrame,
    batch_handler: Callable[[MicroBatch], None],
    run: Run,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that calls `batch_handler` for each micro-batch. After a crash, the uncommitted batch is replayed."""
    spark_context = stream_df.sparkSession.sparkContext

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark_context.getLocalProperty("sql.streaming.queryId")
        batch_handler(MicroBatch(batch_df, batch_id, f"{query_id}-{batch_id}"))

    trigger = (
        {"processingTime": f"{run.interval_seconds} seconds"}
        if run.continuous
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    overrides = (
        {"spark.sql.shuffle.partitions": str(run.state_partitions)}
        if run.state_partitions
        else {}
    )
    # A query copies the session settings when it starts, so they can be restored immediately afterwards.
    with _STREAM_START_LOCK, session_settings(
        stream_df.sparkSession, {**(settings or {}), **overrides}
    ):
        return writer.start(checkpointLocation=run.checkpoint)


def keep_up_to_date(
    aggregate: DataFrame,
    table: KeyedTable,
    run: Run,
    settings: Mapping[str, str] = SMALL_STATE_SETTINGS,
) -> StreamingQuery:
    """Upsert a streaming aggregate into `table`, writing only the rows that each micro-batch changes."""
    return start_stream(
        aggregate,
        lambda batch: table.upsert(batch.rows, batch.id),
        run,
        "update",
        settings,
    )
