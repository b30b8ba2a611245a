"""End-to-end tests for jobs, invoked as functions and through the CLI."""

import json
import logging
import os
import time
import uuid
from collections import Counter

import numpy as np
import pytest

from tests.comparison import assert_rows, connect
from tests.exact_fit import ReferenceLogisticRegression, roc_auc
from tests.rows import (
    CSV_HEADER,
    MODEL,
    NOON_EPOCH_SECONDS,
    csv_line,
    append_parquet_file,
    make_event,
    generate_training_payments,
    make_message,
    payment,
    make_scored_row,
)
from txnrisk.cli import main
from txnrisk.functions.features import is_scorable
from txnrisk.jobs.prepare import PreparationReport, prepare
from txnrisk.jobs.upkeep import MERGED_LEDGER_SCHEMA
from txnrisk.model.store import load_model_versions, save_model
from txnrisk.plans import deliveries
from txnrisk.plans import shared_sql as sql
from txnrisk.schemas import (
    LEDGER_SCHEMA,
    MESSAGE_SCHEMA,
    SCORED_SCHEMA,
    TRAINING_SET_SCHEMA,
)
from txnrisk.sources.csv_files import read_csv
from txnrisk.sources.folder_table import FolderTable
from txnrisk.sources.tables import open_scored_table, read_payments


@pytest.fixture
def txnrisk(spark, tmp_path):
    """Return a CLI runner that expands `@` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def write_csv_batch(path, records, *extra_lines):
    path.write_text("\n".join([CSV_HEADER, *map(csv_line, records), *extra_lines]))


def test_prepare_accounts_for_every_input_line(spark, tmp_path):
    records = [payment(step=step, isFraud=int(step < 3)) for step in range(12)]
    records += [
        payment(step=0),
        payment(step=20, isFraud=1, nameDest=None),
        payment(amount="NA", isFraud=None),
    ]
    write_csv_batch(tmp_path / "raw.csv", records, "", "too,short")
    prepared = prepare(
        spark, *(str(tmp_path / name) for name in ("raw.csv", "training", "landing"))
    )

    assert prepared.report == PreparationReport(
        malformed_lines=1,
        rows_read=15,
        columns=LEDGER_SCHEMA.names,
        classes_read={0: 10, 1: 4},
        missing_values=dict.fromkeys(LEDGER_SCHEMA.names, 0)
        | {"amount": 1, "nameDest": 1, "isFraud": 1},
        incomplete_removed=2,
        duplicates_removed=1,
        majority_target=4,
        classes_written={0: 4, 1: 3},
    )
    assert_rows(
        prepared.landing.quarantine, [(18, "raw.csv", "too,short", "bad_cell_count")]
    )
    assert_rows(
        read_csv(spark, str(tmp_path / "training"), TRAINING_SET_SCHEMA),
        prepared.rows.drop("line_id"),
    )


def test_prepare_accepts_any_column_order_and_preserves_extra_columns(
    spark, txnrisk, tmp_path
):
    extra_columns = ["branch", "status", "fee.in `$`"]
    columns = [*extra_columns, *reversed(LEDGER_SCHEMA.names)]
    records = [
        payment(step=step, isFraud=int(step < 2))
        | dict.fromkeys(extra_columns, f"0{step}")
        for step in range(5)
    ]
    lines = [columns, *([str(record[name]) for name in columns] for record in records)]
    (tmp_path / "raw.csv").write_text(
        "\n".join(map(",".join, lines)), encoding="utf-8-sig"
    )
    txnrisk("prepare @raw.csv @training --landing @landing")

    training_df = read_payments(spark, str(tmp_path / "training"), "csv")
    assert training_df.columns == [name for name in columns if name != "isFraud"] + [
        "isFraud"
    ]
    assert_rows(
        training_df,
        [[record[name] for name in training_df.columns] for record in records],
    )


@pytest.mark.parametrize(
    ("header", "complaint"),
    [
        (CSV_HEADER.replace("amount", "sum"), "lacks"),
        (CSV_HEADER + ",Step", "twice"),
        (CSV_HEADER + ",line_id", "needed for"),
    ],
)
def test_invalid_header_raises_descriptive_error(txnrisk, tmp_path, header, complaint):
    (tmp_path / "raw.csv").write_text(header)
    with pytest.raises(ValueError, match=complaint):
        txnrisk("prepare @raw.csv @training --landing @landing")


def test_training_set_is_balanced_subset_of_cleaned_input(spark, data_dir):
    cleaned_sql = sql.cleaned(f"({deliveries.CSV_INGEST_SQL})", "line_id")
    cleaned_rows = (
        connect(data_dir)
        .sql(f"SELECT line_id, {sql.TRAINING_COLUMNS} FROM {cleaned_sql}")
        .fetchall()
    )
    fraud_count = sum(row[-1] == 1 for row in cleaned_rows)

    training_rows = deliveries.prepare_training_set(spark, data_dir).collect()
    assert Counter(row.isFraud for row in training_rows) == {
        1: fraud_count,
        0: fraud_count * 3 // 2,
    }
    assert len(set(training_rows)) == len(training_rows) and set(
        map(tuple, training_rows)
    ) <= set(cleaned_rows)


def test_pipeline_scores_all_scorable_records_close_to_reference_model(spark, data_dir):
    records = (
        deliveries.csv_ingest(spark, data_dir)
        .filter(is_scorable())
        .orderBy("line_id")
        .collect()
    )
    scored_rows = (
        deliveries.csv_to_report_end_to_end(spark, data_dir)
        .orderBy("line_id")
        .collect()
    )
    passthrough_columns = ["line_id", "step", "type", "amount", "isFraud"]
    assert [[row[name] for name in passthrough_columns] for row in scored_rows] == [
        [row[name] for name in passthrough_columns] for row in records
    ]
    assert len({row.transaction_id for row in scored_rows}) == len(scored_rows)

    training_rows = (
        deliveries.prepare_training_set(spark, data_dir).filter(is_scorable()).collect()
    )
    actual = np.array([row.fraud_probability for row in scored_rows])
    expected = ReferenceLogisticRegression(training_rows).probabilities(records)
    labels = [row.isFraud for row in records]
    assert (
        np.abs(actual - expected).mean() < 0.05
        and roc_auc(labels, actual) > roc_auc(labels, expected) - 0.03
    )


def test_cli_pipeline_passes_data_through_files_and_jdbc(
    spark, txnrisk, tmp_path, capsys
):
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    records = generate_training_payments(600, 0.2)
    write_csv_batch(
        tmp_path / "raw.csv",
        [*records, payment(amount=None), payment(amount="inf")],
        "," * 21_000,
    )

    txnrisk("prepare @raw.csv @training --landing @landing")
    txnrisk("train @training @model --save-as version --max-iterations 1")
    txnrisk("train @training @model --save-as version")
    txnrisk("publish @raw.csv @topic")
    txnrisk(
        f"score @topic @model {jdbc_url} --checkpoint @progress --quarantine @dead --start earliest --drain"
    )
    txnrisk(f"report {jdbc_url} @report")

    assert [
        model.model_id for model in load_model_versions(spark, str(tmp_path / "model"))
    ] == [1, 2]
    scored_df = open_scored_table(spark, jdbc_url).read()
    assert_rows(
        scored_df.select("step", "amount"),
        [(row["step"], row["amount"]) for row in records],
    )
    report_df = spark.read.parquet(str(tmp_path / "report"))
    kpis = dict(report_df.filter("panel = 'kpi'").select("item", "figure").collect())
    assert (
        kpis["total_transactions"] == 600
        and kpis["fraud_count"] == scored_df.filter("prediction = 1").count() > 0
    )
    assert "fraud_volume" in capsys.readouterr().out


def test_publish_quarantines_malformed_lines_and_preserves_extra_columns(
    spark, txnrisk, tmp_path
):
    lines = [
        f',{CSV_HEADER},"line_id"',
        f"0,{csv_line(payment())},07",
        f"1,{csv_line(payment(step='x'))},08",
    ]
    (tmp_path / "raw.csv").write_text("\n".join(lines))
    txnrisk("publish @raw.csv @topic --landing @landing")

    (published_event,) = [
        json.loads(row.value)
        for row in spark.read.parquet(str(tmp_path / "topic")).collect()
    ]
    assert published_event == make_event(
        _c0="0",
        line_id="07",
        timestamp=published_event["timestamp"],
        transaction_id=published_event["transaction_id"],
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "landing" / "kind=quarantine"))
    assert_rows(
        quarantine_df.select("line_id", "file_name", "status"),
        [(3, "raw.csv", "bad_number")],
    )


def test_run_all_requires_empty_workspace(txnrisk, tmp_path, capsys):
    write_csv_batch(
        tmp_path / "raw.csv", generate_training_payments(300, 0.2), "too,short"
    )
    txnrisk("run-all @raw.csv @work")
    assert "|300.0" in capsys.readouterr().out
    with pytest.raises(ValueError, match="not empty"):
        txnrisk("run-all @raw.csv @work")


def test_score_ledger_preserves_all_input_columns(spark, txnrisk, tmp_path):
    save_model(spark, MODEL, str(tmp_path / "model"))
    records = [payment(amount=4000.0), payment(amount=None)]
    write_csv_batch(tmp_path / "raw.csv", records, "too,short")
    txnrisk("score-ledger @raw.csv @model @scores")
    expected = [
        (2, *records[0].values(), 0.0, 0.5, 0.0),
        (3, *records[1].values(), None, None, None),
    ]
    assert_rows(spark.read.parquet(str(tmp_path / "scores")), expected)


def test_watch_alerts_requires_model_and_prints_only_alerts(
    spark, txnrisk, tmp_path, capsys
):
    save_model(spark, MODEL, str(tmp_path / "model"))
    events = [
        make_event(transaction_id="harmless"),
        make_event(transaction_id="suspect", amount=9000.0),
    ]
    append_parquet_file(
        tmp_path / "topic",
        [make_message(i, event) for i, event in enumerate(events)],
        MESSAGE_SCHEMA,
    )
    with pytest.raises(ValueError, match="needs a model"):
        txnrisk("watch @topic @view alerts --checkpoint @progress --drain")

    txnrisk("watch @topic @view alerts --checkpoint @progress --drain --model @model")
    stdout = capsys.readouterr().out
    assert "suspect" in stdout and "harmless" not in stdout


def test_retrain_reads_incoming_csv_files(spark, txnrisk, tmp_path):
    save_model(spark, MODEL, str(tmp_path / "model"))
    append_parquet_file(
        tmp_path / "base", generate_training_payments(200, 0.4), TRAINING_SET_SCHEMA
    )
    (tmp_path / "inbox").mkdir()
    write_csv_batch(
        tmp_path / "inbox" / "monday.csv",
        generate_training_payments(400, 0.1, seed=1),
        "too,short",
    )
    txnrisk(
        "retrain @base @inbox @model @work --input-format parquet --checkpoint @progress --drain"
    )
    assert [
        model.model_id for model in load_model_versions(spark, str(tmp_path / "model"))
    ] == [1, 2]


def test_retrain_ingests_late_file_with_reordered_columns_and_skips_invalid_file(
    spark, txnrisk, tmp_path
):
    save_model(spark, MODEL, str(tmp_path / "model"))
    append_parquet_file(tmp_path / "base", [payment()], TRAINING_SET_SCHEMA)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    write_csv_batch(inbox / "today.csv", [payment(step=2)])
    txnrisk(
        command := "retrain @base @inbox @model @work --input-format parquet --checkpoint @progress --drain"
    )

    late_record = dict(reversed(payment(step=3).items()))
    (inbox / "late.csv").write_text(
        ",".join(f'"{name}"' for name in late_record)
        + "\n"
        + ",".join(map(str, late_record.values()))
    )
    os.utime(inbox / "late.csv", (time.time() - 30 * 86_400,) * 2)
    (inbox / "notes.csv").write_text("not a delivery")
    txnrisk(command)
    assert_rows(
        FolderTable(spark, str(tmp_path / "work" / "payments"), LEDGER_SCHEMA)
        .read()
        .select("step"),
        [(2,), (3,)],
    )


def test_merge_inserts_only_new_payments(spark, txnrisk, tmp_path):
    write_csv_batch(tmp_path / "first.csv", [payment(step=1), payment(step=2)])
    write_csv_batch(
        tmp_path / "second.csv",
        [payment(step=2, isFraud=1), payment(step=3), payment(step=3, isFraud=1)],
    )
    for name in ("first", "second", "second"):
        txnrisk(f"merge @{name}.csv @ledger --landing @landing")
    merged_df = FolderTable(
        spark, str(tmp_path / "ledger"), MERGED_LEDGER_SCHEMA
    ).read()
    assert_rows(merged_df.select("step", "isFraud"), [(1, 0), (2, 0), (3, 0)])


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (
            "backfill",
            [("a", 100.0), ("a", 100.0), (None, 100.0), ("old", 100.0), ("b", 2.0)],
        ),
        ("rescore", [("a", 1.0), (None, 100.0), ("old", 100.0), ("b", 3.0)]),
    ],
)
def test_backfill_and_rescore_are_idempotent(
    spark, txnrisk, tmp_path, command, expected
):
    save_model(spark, MODEL, str(tmp_path / "model"))
    append_parquet_file(
        tmp_path / "scored",
        [make_scored_row(transaction_id=txn_id) for txn_id in ("a", "a", None, "old")],
        SCORED_SCHEMA,
    )
    events = [
        make_event(transaction_id=txn_id, amount=i, timestamp=NOON_EPOCH_SECONDS + i)
        for i, txn_id in enumerate([None, "a", "b", "b"])
    ]
    append_parquet_file(
        tmp_path / "topic",
        [make_message(i, event) for i, event in enumerate(events)],
        MESSAGE_SCHEMA,
    )

    table = FolderTable(spark, str(tmp_path / "scored"), SCORED_SCHEMA)
    for _ in range(2):
        txnrisk(f"{command} @topic @model @scored")
        assert_rows(table.read().select("transaction_id", "amount"), expected)


def test_rescore_rewrites_only_files_with_matching_ids(spark, txnrisk, tmp_path):
    save_model(spark, MODEL, str(tmp_path / "model"))
    table = FolderTable(spark, str(tmp_path / "scored"), SCORED_SCHEMA)
    append_parquet_file(
        tmp_path / "scored", [make_scored_row(transaction_id="far")], SCORED_SCHEMA
    )
    unaffected_files = table.data_files()
    append_parquet_file(
        tmp_path / "scored",
        [make_scored_row(transaction_id=txn_id) for txn_id in ("a", "near")],
        SCORED_SCHEMA,
    )
    files_before = table.data_files()

    append_parquet_file(
        tmp_path / "topic", [make_message(0, make_event(amount=1.0))], MESSAGE_SCHEMA
    )
    txnrisk("rescore @topic @model @scored")
    assert table.data_files().keys() & files_before.keys() == unaffected_files.keys()
    assert_rows(
        table.read().select("transaction_id", "amount"),
        [("a", 1.0), ("near", 100.0), ("far", 100.0)],
    )


def test_compact_is_idempotent_and_rejects_overlapping_paths(spark, txnrisk, tmp_path):
    rows = [
        make_scored_row(),
        make_scored_row(timestamp=NOON_EPOCH_SECONDS + 86_400),
        *[make_scored_row(transaction_id=None, timestamp=-1)] * 2,
    ]
    append_parquet_file(tmp_path / "scored", rows, SCORED_SCHEMA)
    for source, target in [("scored", "once"), ("scored", "once"), ("once", "twice")]:
        txnrisk(f"compact @{source} @{target}")
        compacted_df = spark.read.parquet(str(tmp_path / target))
        assert_rows(
            compacted_df.select("transaction_id", "epoch_day"),
            [("a", 20156), (None, -1), (None, -1)],
        )
    with pytest.raises(ValueError, match="overlap"):
        txnrisk("compact @once @once")


def test_export_alerts_overwrites_previous_export(txnrisk, tmp_path):
    append_parquet_file(
        tmp_path / "busy",
        [make_scored_row(prediction=1.0, type="a,b"), make_scored_row()],
        SCORED_SCHEMA,
    )
    append_parquet_file(tmp_path / "quiet", [make_scored_row()], SCORED_SCHEMA)
    for table, expected_lines in [
        ("busy", [f'a,{NOON_EPOCH_SECONDS},1,"a,b",100.0,1.0,0.1']),
        ("quiet", []),
    ]:
        txnrisk(f"export-alerts @{table} @export")
        (export_file,) = (tmp_path / "export").glob("*.csv")
        assert export_file.read_text().splitlines() == [
            ",".join(SCORED_SCHEMA.names),
            *expected_lines,
        ]


def test_named_query_writes_result_to_output_path(spark, txnrisk, tmp_path, empty_dir):
    txnrisk(f"query fraud_kpis {empty_dir} --output @figures")
    assert_rows(spark.read.parquet(str(tmp_path / "figures")), [(0, 0, 0.0, 0.0)])
