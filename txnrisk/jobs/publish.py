"""Job 3: publish ledger rows as JSON events without their labels."""

import uuid
from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from txnrisk.sources.events import (
    encode_events,
    stamp_timestamp,
    add_transaction_id,
    strip_labels,
)
from txnrisk.sources.tables import LINE_NUMBER, read_raw_payments
from txnrisk.sources.topic import Topic, open_topic


class DeliveryError(RuntimeError):
    """Raised when one or more events could not be delivered to the topic."""


def publish(
    spark: SparkSession,
    input_path: str,
    destination: str,
    *,
    input_format: str = "csv",
    key: Sequence[str] = (),
    landing_path: str | None = None,
    client_settings: Mapping[str, str] | None = None,
) -> None:
    """Publish the ledger at `input_path` to a Kafka address or a message folder using `publish_payments`.

    CSV input does not need to be cleaned first. Malformed lines are quarantined at `landing_path`, and the line
    number is the default key. For Parquet input, `row_id` is excluded from the events.
    """
    ledger = read_raw_payments(spark, input_path, input_format, landing_path)
    topic = open_topic(spark, destination, client_settings=client_settings)
    if input_format == "csv":
        publish_payments(ledger, topic, key or [LINE_NUMBER], withheld=[LINE_NUMBER])
    else:
        publish_payments(ledger, topic, key, withheld=["row_id"])


def publish_payments(
    ledger: DataFrame,
    topic: Topic,
    key: Sequence[str] = (),
    withheld: Sequence[str] = (),
) -> str:
    """Publish each row once with a timestamp and a new transaction id, dropping the label and `withheld` columns.

    If `key` specifies a unique key, ids are derived from it and from the returned namespace, so
    `add_transaction_id` can trace events back to their source rows. Fails if a label column is missing.
    """
    namespace = uuid.uuid4().hex
    events = stamp_timestamp(add_transaction_id(strip_labels(ledger), key, namespace))
    messages = encode_events(events.drop(*withheld))
    try:
        topic.send(messages)
    except (Py4JJavaError, PySparkException) as error:
        # Rows are read lazily during the send, so errors from corrupt input files also surface here.
        if "FAILED_READ_FILE" in str(error):
            raise
        raise DeliveryError(f"events could not be delivered to {topic}") from error
    return namespace
