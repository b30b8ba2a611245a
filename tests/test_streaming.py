"""Tests that streaming results are independent of micro-batch boundaries, crashes and restarts."""

import random
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta, timezone
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tests.comparison import assert_matches_sql, assert_rows
from tests.folders import odd_tables
from tests.rows import (
    MODEL,
    NOON_EPOCH_SECONDS,
    csv_line,
    append_parquet_file,
    make_event,
    generate_training_payments,
    create_ledger_df,
    make_message,
    payment,
    sigmoid,
)
from txnrisk.jobs.score import start_scoring
from txnrisk.jobs.watch import TopicViews, top_alerts
from txnrisk.model.scoring import score
from txnrisk.model.store import (
    add_model_version,
    load_model,
    load_model_versions,
    save_model,
)
from txnrisk.plans import streams as queries
from txnrisk.schemas import (
    CSV_LINE_SCHEMA,
    MESSAGE_SCHEMA,
    SCORED_SCHEMA,
    TRACED_SCORED_SCHEMA,
)
from txnrisk.sources import files
from txnrisk.sources.data_folder import DataFolder
from txnrisk.sources.folder_table import FolderTable
from txnrisk.sources.topic import EARLIEST, LATEST, FolderTopic
from txnrisk.streaming.cases import AlertCases
from txnrisk.streaming.dead_letters import DEAD_LETTER_SCHEMA
from txnrisk.streaming.retraining import Retrainer
from txnrisk.streaming.runner import Run
from txnrisk.streaming.scorer import BATCH_LOG_SCHEMA


class StreamWorkspace:
    """Input, model, checkpoint and output directories for a streaming query under test."""

    def __init__(self, spark, root: Path) -> None:
        self.spark, self.root = spark, root
        self.inbox = root / "inbox"
        self.model_path = str(root / "model")
        self.run = Run(str(root / "checkpoint"))
        self.scored, self.dead_letters = self.table(
            "scored", TRACED_SCORED_SCHEMA
        ), self.table("dead", DEAD_LETTER_SCHEMA)
        self.inbox.mkdir()

    def table(self, name: str, schema) -> FolderTable:
        return FolderTable(self.spark, str(self.root / name), schema)

    def messages(self):
        return FolderTopic(self.spark, str(self.inbox)).stream()

    def send(self, *messages: dict) -> None:
        append_parquet_file(self.inbox, messages, MESSAGE_SCHEMA)

    def start_scorer(self, continuous: bool = False, **options) -> StreamingQuery:
        options = {
            "quarantine_path": self.dead_letters.path,
            "start": EARLIEST,
        } | options
        run_config = replace(self.run, continuous=continuous)
        return start_scoring(
            self.spark,
            str(self.inbox),
            self.model_path,
            self.scored,
            run_config,
            **options,
        )

    def forget_last_commit(self) -> None:
        """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
        commits_dir = Path(self.run.checkpoint, "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def feed_with_crash(
        self,
        start_query: Callable[[], StreamingQuery],
        table_name="topic_messages",
        schema=MESSAGE_SCHEMA,
    ) -> None:
        """Send an edge-case table in random order as three batches, restarting the query for each and replaying one."""
        rows = odd_tables()[table_name]
        rows = random.Random(0).sample(rows, len(rows))
        for batch_index in range(3):
            append_parquet_file(self.inbox, rows[batch_index::3], schema)
            start_query().awaitTermination()
            if batch_index == 1:
                self.forget_last_commit()


@pytest.fixture
def site(spark, tmp_path):
    return StreamWorkspace(spark, tmp_path)


@pytest.fixture
def odd_model(spark, odd_dir):
    return load_model(spark, DataFolder(spark, odd_dir).model_path)


def test_every_message_is_scored_or_quarantined_exactly_once(
    spark, site, odd_dir, odd_model
):
    save_model(spark, odd_model, site.model_path)
    site.feed_with_crash(site.start_scorer)
    assert_matches_sql(
        site.scored.read().select(SCORED_SCHEMA.names),
        queries.STREAM_SCORE_TRANSACTIONS_SQL,
        odd_dir,
    )

    dead_letters_df = site.dead_letters.read()
    assert_matches_sql(
        dead_letters_df.drop("broker_time", "value"),
        queries.QUARANTINE_BAD_EVENTS_SQL,
        odd_dir,
    )
    assert (
        dead_letters_df.select(MESSAGE_SCHEMA.names)
        .exceptAll(DataFolder(spark, odd_dir).messages)
        .isEmpty()
    )

    files_before_restart = site.scored.read().inputFiles()
    site.start_scorer(on_batch=pytest.fail).awaitTermination()
    assert site.scored.read().inputFiles() == files_before_restart


def test_batch_without_scores_is_logged_but_not_written(spark, site):
    save_model(spark, MODEL, site.model_path)
    batch_log = site.table("log", BATCH_LOG_SCHEMA)
    start_query = partial(
        site.start_scorer, on_batch=lambda report: report.store(batch_log)
    )
    site.send(make_message(0, None))
    start_query().awaitTermination()
    assert not site.scored.exists()

    site.send(
        make_message(1, make_event()),
        make_message(2, make_event(amount=9000.0)),
        make_message(3, make_event(step=None)),
    )
    start_query().awaitTermination()
    assert_rows(batch_log.read(), [(0, 1, 0, 0, False), (1, 3, 2, 1, True)])


def test_unscorable_message_fails_query_without_quarantine(spark, site):
    save_model(spark, MODEL, site.model_path)
    site.send(make_message(0, make_event()), make_message(1, make_event(amount=None)))
    with pytest.raises(StreamingQueryException, match="cannot be scored"):
        site.start_scorer(quarantine_path=None).awaitTermination()
    assert not site.scored.exists()


def test_starting_at_latest_skips_backlog_but_resumes_from_checkpoint(spark, site):
    save_model(spark, MODEL, site.model_path)
    site.send(
        make_message(0, make_event())
        | {"broker_time": datetime.now(timezone.utc) - timedelta(seconds=1)}
    )
    site.start_scorer(start=LATEST).awaitTermination()
    site.send(
        make_message(1, make_event()) | {"broker_time": datetime.now(timezone.utc)}
    )
    site.start_scorer(start=LATEST).awaitTermination()
    assert_rows(site.scored.read().select("message_id"), [(1,)])


@pytest.mark.parametrize(
    ("follow_model", "model_ids"), [(False, [1, 1, 2]), (True, [1, 2, 2])]
)
def test_new_model_is_loaded_on_restart_or_hot_reloaded(
    spark, site, follow_model, model_ids
):
    save_model(spark, MODEL, site.model_path)
    site.send(make_message(0, make_event(amount=0.0)))
    query = site.start_scorer(continuous=True, follow_model=follow_model)
    try:
        query.processAllAvailable()
        add_model_version(
            spark, replace(MODEL, model_id=2, intercept=5.0), site.model_path
        )
        site.send(make_message(1, make_event(amount=0.0)))
        # The first call may return early if a directory listing started before the new file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    site.send(make_message(2, make_event(amount=0.0)))
    site.start_scorer().awaitTermination()

    expected = [
        (i, model_id, sigmoid({1: -4, 2: 4}[model_id]))
        for i, model_id in enumerate(model_ids)
    ]
    assert_rows(
        site.scored.read().select("message_id", "model_id", "fraud_probability"),
        expected,
    )


VIEW_STATEMENTS = {
    "figures": queries.STREAM_LIVE_KPIS_SQL,
    "windows": queries.STREAM_WINDOWED_FRAUD_RATE_SQL,
    "delays": queries.STREAM_EVENT_DELAYS_SQL,
    "cases": queries.STREAM_ALERT_CASES_SQL,
    "cashouts": queries.STREAM_TRANSFER_CASHOUT_PAIRS_SQL,
    "deduplicated": queries.STREAM_DEDUP_EVENTS_SQL,
}


@pytest.mark.parametrize("name", VIEW_STATEMENTS)
def test_live_view_processes_out_of_order_messages_exactly_once(
    spark, site, odd_dir, name
):
    views = TopicViews(
        FolderTopic(spark, str(site.inbox)), DataFolder(spark, odd_dir).model_path
    )
    view = getattr(views, name)(str(site.root / "view"))
    site.feed_with_crash(partial(view.start, site.run))
    assert_matches_sql(view.read(), VIEW_STATEMENTS[name], odd_dir)
    assert view.read().count() > 5


def test_top_alerts_view_is_idempotent_on_replay(spark, site, odd_dir):
    view = top_alerts(
        files.stream_parquet_recursive(spark, SCORED_SCHEMA, str(site.inbox)),
        str(site.root / "view"),
    )
    site.feed_with_crash(
        partial(view.start, site.run), "scored_transactions", SCORED_SCHEMA
    )
    assert_matches_sql(view.read(), queries.STREAM_TOP_ALERTS_SQL, odd_dir)


def test_late_alert_merges_two_cases(spark, site):
    cases = AlertCases(spark, str(site.root / "cases"))
    spans = []
    for offsets in ([0, 3600, 5401], [1800]):
        site.send(
            *[
                make_message(
                    offset,
                    make_event(amount=9000.0, timestamp=NOON_EPOCH_SECONDS + offset),
                )
                for offset in offsets
            ]
        )
        cases.start(site.messages(), MODEL, site.run).awaitTermination()
        spans.append(
            sorted(
                (
                    row.first_timestamp - NOON_EPOCH_SECONDS,
                    row.last_timestamp - NOON_EPOCH_SECONDS,
                )
                for row in cases.read().collect()
            )
        )
    assert spans == [[(0, 0), (3600, 3600), (5401, 5401)], [(0, 3600), (5401, 5401)]]


def test_late_transfer_joins_cashouts_within_next_hour_across_midnight(spark, site):
    view = TopicViews(FolderTopic(spark, str(site.inbox))).cashouts(
        str(site.root / "view")
    )
    transfer_timestamp = NOON_EPOCH_SECONDS + 12 * 3600 - 1
    cashouts = [
        make_event(type="CASH_OUT", nameOrig="C2", timestamp=transfer_timestamp + gap)
        for gap in (-1, 0, 3600, 3601)
    ]
    site.send(*[make_message(i, event) for i, event in enumerate(cashouts)])
    view.start(site.run).awaitTermination()
    site.send(
        make_message(9, make_event(type="TRANSFER", timestamp=transfer_timestamp))
    )
    view.start(site.run).awaitTermination()
    assert_rows(view.read(), [(9, 1, "C2", 100.0, 0), (9, 2, "C2", 100.0, 3600)])


def test_cashout_join_reads_only_adjacent_hour_partitions(spark, site):
    view = TopicViews(FolderTopic(spark, str(site.inbox))).cashouts(
        str(site.root / "view")
    )
    site.send(
        *[
            make_message(
                hours,
                make_event(
                    type="TRANSFER", timestamp=NOON_EPOCH_SECONDS + 3600 * hours
                ),
            )
            for hours in (0, 3)
        ]
    )
    view.start(site.run).awaitTermination()
    # Corrupt the later transfer's file so the query fails if it reads it.
    max((site.root / "view" / "legs").rglob("*.parquet")).write_text("unreadable")
    site.send(
        make_message(
            9,
            make_event(
                type="CASH_OUT", nameOrig="C2", timestamp=NOON_EPOCH_SECONDS + 60
            ),
        )
    )
    view.start(site.run).awaitTermination()
    assert_rows(view.read(), [(0, 9, "C2", 100.0, 60)])


def test_state_partition_count_is_configurable(spark, site):
    site.send(make_message(0, make_event()))
    view = TopicViews(FolderTopic(spark, str(site.inbox))).delays(
        str(site.root / "view")
    )
    query = view.start(replace(site.run, state_partitions=3))
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3


@pytest.mark.parametrize("saved_before_crash", [False, True])
def test_interrupted_model_promotion_is_completed_and_recorded_on_restart(
    spark, site, monkeypatch, saved_before_crash
):
    def simulate_crash(*args):
        if saved_before_crash:
            add_model_version(*args)
        raise OSError("crash")

    save_model(spark, MODEL, site.model_path)
    retrainer = Retrainer(
        create_ledger_df(spark, generate_training_payments(300, 0.4)),
        site.model_path,
        str(site.root / "work"),
    )
    append_parquet_file(
        site.inbox,
        [{"line_id": 1, "file_name": "a.csv", "line": csv_line(payment())}],
        CSV_LINE_SCHEMA,
    )
    lines_df = files.stream_parquet_recursive(spark, CSV_LINE_SCHEMA, str(site.inbox))
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patched.setattr(
            "txnrisk.streaming.retraining.add_model_version", simulate_crash
        )
        retrainer.start(lines_df, site.run).awaitTermination()

    retrainer.start(lines_df, site.run).awaitTermination()
    assert_rows(retrainer.decisions.read().select("promoted", "model_id"), [(True, 2)])
    assert [
        model.model_id for model in load_model_versions(spark, site.model_path)
    ] == [1, 2]


def test_retraining_promotes_only_a_better_model(spark, site):
    save_model(spark, MODEL, site.model_path)
    base_payments = generate_training_payments(600, 0.4)
    new_payments = generate_training_payments(900, 0.05, seed=1)
    retrainer = Retrainer(
        create_ledger_df(spark, base_payments),
        site.model_path,
        str(site.root / "retraining"),
        min_gain=0.05,
    )
    for records in (
        new_payments[:800],
        base_payments[:50] + new_payments[:50],
        new_payments[700:],
    ):
        lines = ["not a record", *map(csv_line, records)]
        append_parquet_file(
            site.inbox,
            [
                {"line_id": i, "file_name": "a.csv", "line": line}
                for i, line in enumerate(lines)
            ],
            CSV_LINE_SCHEMA,
        )
        retrainer.start(
            files.stream_parquet_recursive(spark, CSV_LINE_SCHEMA, str(site.inbox)),
            site.run,
        ).awaitTermination()
        site.forget_last_commit()

    decisions_df = retrainer.decisions.read()
    expected = [(0, 800, True, 2), (1, 0, False, 2), (2, 100, False, 2)]
    assert_rows(
        decisions_df.select("batch_id", "new_payments", "promoted", "model_id"),
        expected,
    )
    assert [
        model.model_id for model in load_model_versions(spark, site.model_path)
    ] == [1, 2]

    holdout_df = create_ledger_df(spark, generate_training_payments(1000, 0.4, seed=2))
    old_scores_df, new_scores_df = (
        score(holdout_df, model)
        for model in load_model_versions(spark, site.model_path)
    )
    assert new_scores_df.filter("prediction = isFraud").count() > max(
        750, old_scores_df.filter("prediction = isFraud").count()
    )
