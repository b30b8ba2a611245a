"""The scoring stream: decode each message, score it, and append it to the scored table."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions.constants import create_literal_df
from txnrisk.functions.features import is_scorable
from txnrisk.functions.figures import fraud_count, row_count
from txnrisk.model.logistic import LogisticModel
from txnrisk.model.scoring import score
from txnrisk.runtime import cached, run_concurrently
from txnrisk.schemas import BIGINT, BOOLEAN, schema_of
from txnrisk.sources.events import decode_events
from txnrisk.sources.folder_table import FolderTable
from txnrisk.sources.tables import Table
from txnrisk.streaming.dead_letters import dead_letters
from txnrisk.streaming.runner import MicroBatch, Run, start_stream

log = logging.getLogger(__name__)

BATCH_LOG_SCHEMA = schema_of(
    batch_id=BIGINT, messages=BIGINT, records=BIGINT, alerts=BIGINT, written=BOOLEAN
)


@dataclass(frozen=True)
class BatchReport:
    """Counts of messages received, records scored and fraud alerts for one micro-batch."""

    batch_id: int
    name: str
    messages: int
    records: int
    alerts: int

    def store(self, table: FolderTable) -> None:
        """Append this report to a table with the schema `BATCH_LOG_SCHEMA`."""
        entry = {**asdict(self), "written": self.records > 0}
        table.append(
            create_literal_df(table.spark, [entry], BATCH_LOG_SCHEMA), self.name
        )


@dataclass(frozen=True)
class Scorer:
    """Scores a message stream into `table`, whose schema determines which columns are written.

    Writes are exactly-once for a folder table, even across crashes, and at-least-once for a database.
    `model_for_batch` is called once per micro-batch. Unscorable messages go to `quarantine`; if it is None,
    they fail the query before any of their batch is written. `on_batch` is called after each batch
    has been written.
    """

    model_for_batch: Callable[[], LogisticModel]
    table: Table
    quarantine: FolderTable | None
    on_batch: Callable[[BatchReport], None] | None = None

    def start(self, messages: DataFrame, run: Run) -> StreamingQuery:
        """Start scoring, or resume from the run's checkpoint."""
        return start_stream(messages, self._score_batch, run)

    def _score_batch(self, batch: MicroBatch) -> None:
        scorable = is_scorable()
        # Only dead letters need the raw payload, so null it out for scorable rows before caching.
        decoded_df = decode_events(batch.rows).withColumn(
            "value", when(~scorable, col("value"))
        )
        with cached(decoded_df) as events_df:
            scored_df = score(events_df, self.model_for_batch())
            counts = scored_df.agg(
                row_count(), count("prediction"), fraud_count()
            ).first()
            report = BatchReport(batch.id, batch.name, *counts)

            writes = []
            if unscorable_count := report.messages - report.records:
                if self.quarantine is None:
                    raise ValueError(
                        f"batch {batch.id} holds {unscorable_count} messages that cannot be scored"
                    )
                writes.append(
                    partial(self.quarantine.append, dead_letters(events_df), batch.name)
                )
            if report.records:
                writes.append(
                    partial(self.table.append, scored_df.filter(scorable), batch.name)
                )
            run_concurrently(events_df.sparkSession, writes)

        log.info(
            "batch %d: scored %d of %d messages",
            report.batch_id,
            report.records,
            report.messages,
        )
        if self.on_batch:
            self.on_batch(report)
