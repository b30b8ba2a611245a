"""Idempotent table maintenance jobs: merge, backfill, rescore and compact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from txnrisk.functions.periods import epoch_day
from txnrisk.ledger.cleaning import clean, new_payments
from txnrisk.model.logistic import LogisticModel
from txnrisk.model.scoring import score
from txnrisk.operators.dedup import keep_first, keep_last
from txnrisk.operators.skew import lookup_join, prefilter_by_keys
from txnrisk.reports.delivery import get_events_with_id
from txnrisk.runtime import cached, write_and_read
from txnrisk.schemas import (
    BIGINT,
    EVENT_SCHEMA,
    LEDGER_SCHEMA,
    SCORED_SCHEMA,
    STRING,
    schema_of,
    types_of,
)
from txnrisk.sources.csv_lines import LandedDelivery
from txnrisk.sources.folder_table import FolderTable
from txnrisk.sources.tables import Table, read_scored_table

# The cleaned ledger with lineage columns: each row's origin ('ledger' or 'delivery') and its id in that source.
MERGED_LEDGER_SCHEMA = schema_of(
    origin=STRING, source_id=BIGINT, **types_of(LEDGER_SCHEMA)
)

# A scored table that also records whether rescoring 'updated' or 'inserted' a row. `action` is null for other rows.
RESCORED_SCHEMA = schema_of(**types_of(SCORED_SCHEMA), action=STRING)

_KEY_COLUMNS = ["transaction_id"]

# Broadcast up to about 300,000 rescored ids to avoid shuffling the existing rows.
_MAX_BROADCAST_ID_BYTES = 16 * 1024 * 1024


def store_cleaned_ledger(ledger: DataFrame, id_column: str, table: FolderTable) -> None:
    """Overwrite a `MERGED_LEDGER_SCHEMA` table with the cleaned `ledger`."""
    table.replace(_with_origin(clean(ledger, id_column), "ledger", id_column))


def merge_ledger_batch(batch: LandedDelivery, table: FolderTable) -> DataFrame:
    """Append the batch's new payments to a `MERGED_LEDGER_SCHEMA` table and return them. Existing rows never change."""
    new_rows = new_payments(batch.records, table.read(), "line_id")
    return table.read_batch(table.append(_with_origin(new_rows, "delivery", "line_id")))


def backfill(
    messages: DataFrame, model: LogisticModel, table: FolderTable
) -> DataFrame:
    """Score and append the first message for each id missing from the scored table, and return the new rows."""
    with cached(
        keep_first(_events_with_message_id(messages), _KEY_COLUMNS, ["message_id"])
    ) as first_events:
        missing_events = first_events.join(
            prefilter_by_keys(
                table.read().select(_KEY_COLUMNS), first_events, _KEY_COLUMNS
            ).distinct(),
            _KEY_COLUMNS,
            "left_anti",
        )
        return table.read_batch(table.append(score(missing_events, model)))


def rescore(messages: DataFrame, model: LogisticModel, table: FolderTable) -> None:
    """Score the latest event for each id and upsert it, replacing all existing rows with that id.

    Only files that contain a matching id are rewritten. The commit is atomic, so a failed
    run leaves the table unchanged. Stop any stream that writes to the table first.
    """
    latest_events = keep_last(
        _events_with_message_id(messages), _KEY_COLUMNS, ["timestamp", "message_id"]
    )
    existing_files = table.data_files()
    with cached(score(latest_events, model).select(SCORED_SCHEMA.names)) as rescored:
        if not existing_files:
            table.replace(rescored.withColumn("action", lit("inserted")))
            return
        candidate_keys = prefilter_by_keys(
            table.read().select(*_KEY_COLUMNS, "_metadata.file_path"),
            rescored,
            _KEY_COLUMNS,
        ).distinct()
        with cached(
            candidate_keys.join(rescored, _KEY_COLUMNS, "left_semi")
        ) as matched_keys:
            affected_files = [
                row.file_path
                for row in matched_keys.select("file_path").distinct().collect()
            ]
            updated_keys = (
                matched_keys.select(_KEY_COLUMNS)
                .distinct()
                .withColumn("action", lit("updated"))
            )
            upserts = rescored.join(updated_keys, _KEY_COLUMNS, "left").fillna(
                {"action": "inserted"}
            )

            # Existing rows can be exact duplicates, so salt by row position to spread them across partitions.
            existing_rows = table.read_files(affected_files).withColumn(
                "place", monotonically_increasing_id()
            )
            unchanged_rows = lookup_join(
                existing_rows,
                rescored.select(_KEY_COLUMNS),
                _KEY_COLUMNS,
                "place",
                "left_anti",
                _MAX_BROADCAST_ID_BYTES,
            )
            table.replace(
                upserts.unionByName(unchanged_rows, allowMissingColumns=True),
                keeping=existing_files.keys() - affected_files,
            )


def compact(spark: SparkSession, table: str | Table, output_path: str) -> DataFrame:
    """Deduplicate by transaction id, overwrite `output_path` partitioned by `epoch_day`, and return the result.

    The latest row for each id is kept, with ties broken by the greatest values. All rows with a null id are kept.
    """
    scored = read_scored_table(spark, table, output_path)
    order_columns = [
        "timestamp",
        "fraud_probability",
        "step",
        "type",
        "amount",
        "prediction",
    ]
    deduplicated = keep_last(
        scored.filter("transaction_id IS NOT NULL"), _KEY_COLUMNS, order_columns
    )
    output_rows = deduplicated.union(scored.filter("transaction_id IS NULL")).select(
        "*", epoch_day(col("timestamp"))
    )
    # Rebalancing coalesces small day partitions into few files and splits large ones across tasks.
    return write_and_read(
        output_rows.hint("rebalance", "epoch_day"),
        output_path,
        "compacted-table",
        partition_by="epoch_day",
    )


def _with_origin(payments: DataFrame, origin: str, id_column: str) -> DataFrame:
    return payments.withColumns({"origin": lit(origin), "source_id": col(id_column)})


def _events_with_message_id(messages: DataFrame) -> DataFrame:
    return get_events_with_id(messages).selectExpr("message_id", *EVENT_SCHEMA.names)
