"""Materialized views of a topic. Each is stored in a folder and maintained by its own streaming query."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from txnrisk.model.logistic import LogisticModel
from txnrisk.model.scoring import decode_scorable_events, score
from txnrisk.model.store import load_model
from txnrisk.schemas import SCORED_SCHEMA
from txnrisk.sources.folder_table import FolderTable, KeyedTable
from txnrisk.sources.topic import Topic
from txnrisk.streaming import monitors
from txnrisk.streaming.cases import AlertCases
from txnrisk.streaming.cashouts import CASHOUT_PAIR_SCHEMA, start_pairing
from txnrisk.streaming.dead_letters import DEAD_LETTER_SCHEMA, start_quarantine
from txnrisk.streaming.redeliveries import start_deduplicating_scorer
from txnrisk.streaming.runner import Run, keep_up_to_date


@dataclass(frozen=True)
class StreamingView:
    """A materialized view: `start` runs or resumes its query; `read` returns its rows as of the last micro-batch."""

    start: Callable[[Run], StreamingQuery]
    read: Callable[[], DataFrame]


@dataclass(frozen=True)
class TopicViews:
    """Streaming views that read a topic from its earliest message. Views that score events require `model_path`."""

    topic: Topic
    model_path: str | None = None

    def figures(self, path: str) -> StreamingView:
        """Summary metrics per transaction type."""
        return _create_aggregate_view(
            monitors.aggregate_metrics_by_type(self._scored()), ["type"], path
        )

    def windows(self, path: str) -> StreamingView:
        """Summary metrics in one-hour windows that slide every 15 minutes."""
        return _create_aggregate_view(
            monitors.aggregate_metrics_by_window(self._scored()), ["window_start"], path
        )

    def delays(self, path: str) -> StreamingView:
        """Late and early events per partition and hour."""
        return _create_aggregate_view(
            monitors.aggregate_delays_by_hour(self.topic.stream()),
            ["topic_partition", "hour_start"],
            path,
        )

    def alerts(self, path: str) -> StreamingView:
        """The top alerts so far, ranked by fraud probability."""
        return top_alerts(self._scored(), path)

    def cases(self, path: str) -> StreamingView:
        """Each recipient's alerts, grouped into cases."""
        cases = AlertCases(self.topic.spark, path)
        return StreamingView(
            partial(cases.start, self.topic.stream(), self._model()), cases.read
        )

    def cashouts(self, path: str) -> StreamingView:
        """Transfers whose recipient cashes out the same amount within an hour."""
        pairs_table = FolderTable(
            self.topic.spark, f"{path}/pairs", CASHOUT_PAIR_SCHEMA
        )
        return StreamingView(
            partial(start_pairing, self.topic.stream(), pairs_table, f"{path}/legs"),
            pairs_table.read,
        )

    def deduplicated(self, path: str) -> StreamingView:
        """Scored events, deduplicated to remove redeliveries."""
        table = FolderTable(self.topic.spark, path, SCORED_SCHEMA)
        return StreamingView(
            partial(
                start_deduplicating_scorer, self.topic.stream(), self._model(), table
            ),
            table.read,
        )

    def unscorable(self, path: str) -> StreamingView:
        """The messages that cannot be scored, with the reason."""
        table = FolderTable(self.topic.spark, path, DEAD_LETTER_SCHEMA)
        return StreamingView(
            partial(start_quarantine, self.topic.stream(), table), table.read
        )

    def _model(self) -> LogisticModel:
        if self.model_path is None:
            raise ValueError("this view scores events, so it needs a model")
        return load_model(self.topic.spark, self.model_path)

    def _scored(self) -> DataFrame:
        return score(decode_scorable_events(self.topic.stream()), self._model())


def top_alerts(scored: DataFrame, path: str) -> StreamingView:
    """Create a view of the top alerts by fraud probability from any stream of scored rows."""
    table = KeyedTable(
        scored.sparkSession, path, monitors.TOP_ALERT_SCHEMA, ["position"]
    )
    return StreamingView(
        partial(monitors.start_top_alerts, scored, table),
        lambda: table.read().drop("prediction"),
    )


def _create_aggregate_view(
    aggregated: DataFrame, key_columns: Sequence[str], path: str
) -> StreamingView:
    table = KeyedTable(aggregated.sparkSession, path, aggregated.schema, key_columns)
    return StreamingView(partial(keep_up_to_date, aggregated, table), table.read)
