"""Event topics backed by Kafka or by a folder of Parquet message files.

Both provide `message_id`, `topic_partition`, `broker_time` and `value`. Kafka requires Spark's
`spark-sql-kafka-0-10` connector package on the classpath.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from txnrisk.runtime import get_conf_with_prefix
from txnrisk.schemas import MESSAGE_SCHEMA, TIMESTAMP, schema_of
from txnrisk.sources import files

DEFAULT_TOPIC = "transactions"
STARTING_POSITIONS = ("latest", "earliest")

_KAFKA_SCHEME = "kafka://"
_SETTINGS_PREFIX = "spark.txnrisk.kafka."

# Each `FolderTopic.send` call creates a subfolder named with this prefix and the lowest message ID it may assign.
_SEND_PREFIX = "first_id="

# A Kafka message ID packs the partition into this many low bits and the offset into the remaining high bits.
_PARTITION_BITS = 16

# Default per-core limit on messages per micro-batch when processing a backlog.
_BATCH_MESSAGES_PER_CORE = 2_000_000


@dataclass(frozen=True)
class Start:
    """The starting position of a new stream. Ignored when resuming from a checkpoint.

    'latest' skips messages that reached the broker before `time`, which defaults to the stream's initial
    start time. 'earliest' reads all messages.
    """

    position: str = "latest"
    time: datetime | None = None

    def __post_init__(self) -> None:
        if self.position not in STARTING_POSITIONS:
            raise ValueError(
                f"the starting position must be one of {STARTING_POSITIONS}, not {self.position!r}"
            )
        if self.time and self.position != "latest":
            raise ValueError("a start time only applies to the position 'latest'")


EARLIEST = Start("earliest")
LATEST = Start("latest")


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. `batch_limit` is the maximum number of messages per micro-batch.

    `client_settings`, such as `client.id` and SASL or TLS options, are passed to the Kafka clients.
    """

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC
    batch_limit: int | None = None
    client_settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        return from_kafka_records(
            self.spark.read.format("kafka")
            .options(**self.read_options(EARLIEST))
            .load()
        )

    def stream(
        self, start: Start = EARLIEST, checkpoint: str | None = None
    ) -> DataFrame:
        """Stream the topic's messages. `checkpoint` is unused, as Spark checkpoints Kafka's starting offsets itself."""
        return from_kafka_records(
            self.spark.readStream.format("kafka")
            .options(**self.read_options(start))
            .load()
        )

    def send(self, messages: DataFrame) -> None:
        """Publish each `value` without a key. The job fails if the broker does not acknowledge a message."""
        messages.select("value").write.format("kafka").options(
            **self.write_options()
        ).save()

    def read_options(self, start: Start) -> dict[str, str]:
        """Return the Kafka source options for reading from `start`."""
        options = {**self._client_options(), "subscribe": self.name}
        if start.time:
            options["startingTimestamp"] = str(int(start.time.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        else:
            options["startingOffsets"] = start.position
        num_cores = self.spark.sparkContext.defaultParallelism
        options["maxOffsetsPerTrigger"] = str(
            self.batch_limit or _BATCH_MESSAGES_PER_CORE * num_cores
        )
        # Allow a skewed partition's offset range to be split across multiple tasks.
        options["minPartitions"] = str(num_cores)
        return options

    def write_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {"kafka.acks": "all", **self._client_options(), "topic": self.name}

    def _client_options(self) -> dict[str, str]:
        settings = {**self.client_settings, "bootstrap.servers": self.servers}
        return {f"kafka.{name}": value for name, value in settings.items()}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, with a unique ID that increases with the offset within a partition."""
    return records.selectExpr(
        f"shiftleft(offset, {_PARTITION_BITS}) + partition AS message_id",
        "partition AS topic_partition",
        "timestamp AS broker_time",
        "value",
    )


@dataclass(frozen=True)
class FolderTopic:
    """A file-backed topic for one publisher at a time. `batch_limit` is the maximum number of files per micro-batch."""

    spark: SparkSession
    path: str
    batch_limit: int | None = None

    def read(self) -> DataFrame:
        """Read all messages currently in the folder."""
        return (
            self.spark.read.schema(MESSAGE_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def stream(
        self, start: Start = EARLIEST, checkpoint: str | None = None
    ) -> DataFrame:
        """Stream the topic's messages. For 'latest', the initial start time is persisted under `checkpoint`."""
        messages = files.stream_parquet_recursive(
            self.spark, MESSAGE_SCHEMA, self.path, self.batch_limit
        )
        if start.position == "earliest":
            return messages
        return messages.filter(
            col("broker_time") >= (start.time or self._first_start(checkpoint))
        )

    def send(self, messages: DataFrame) -> None:
        """Publish each `value`. Messages become visible only once all are written, and a failed write fails the job."""
        first_id = self._next_id()
        messages.selectExpr(
            f"{first_id} + monotonically_increasing_id() AS message_id",
            "spark_partition_id() AS topic_partition",
            "current_timestamp() AS broker_time",
            "value",
        ).write.parquet(f"{self.path}/{_SEND_PREFIX}{first_id}")

    def _next_id(self) -> int:
        """Return an ID greater than all existing message IDs, scanning only the latest published batch."""
        batch_folders = files.children(self.spark, self.path, f"{_SEND_PREFIX}*")
        latest_start_id = max(
            (int(name.removeprefix(_SEND_PREFIX)) for name in batch_folders), default=0
        )
        folder = (
            f"{self.path}/{_SEND_PREFIX}{latest_start_id}"
            if batch_folders
            else self.path
        )
        max_id = (
            files.read_parquet_recursive(self.spark, MESSAGE_SCHEMA, folder)
            .agg(F.max("message_id"))
            .first()[0]
        )
        return max(latest_start_id, max_id or 0) + 1

    def _first_start(self, checkpoint: str | None) -> datetime:
        if checkpoint is None:
            raise ValueError("starting at 'latest' needs a start time or a checkpoint")
        start_path = f"{checkpoint}/first_start"
        start_df = files.read_parquet_recursive(
            self.spark, schema_of(time=TIMESTAMP), start_path
        )
        if start_row := start_df.select(unix_micros("time")).first():
            return datetime.fromtimestamp(start_row[0] / 1e6, timezone.utc)
        now = datetime.now(timezone.utc)
        self.spark.range(1, numPartitions=1).select(lit(now).alias("time")).write.mode(
            "append"
        ).parquet(start_path)
        return now


Topic = KafkaTopic | FolderTopic


def open_topic(
    spark: SparkSession,
    location: str,
    batch_limit: int | None = None,
    client_settings: Mapping[str, str] | None = None,
) -> Topic:
    """Open a Kafka topic for `kafka://host:port[,host:port][/name]`, or a folder topic for any other location.

    Kafka clients use the session's `spark.txnrisk.kafka.<setting>` values, overridden by `client_settings`.
    """
    if not location.startswith(_KAFKA_SCHEME):
        return FolderTopic(spark, location, batch_limit)
    servers, _, topic_name = location.removeprefix(_KAFKA_SCHEME).partition("/")
    settings = {
        **get_conf_with_prefix(spark, _SETTINGS_PREFIX),
        **(client_settings or {}),
    }
    return KafkaTopic(
        spark, servers, topic_name or DEFAULT_TOPIC, batch_limit, settings
    )
