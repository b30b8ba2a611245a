"""Test per-payment recipient history against brute-force results and check that its physical plan is efficient."""

import math
import random
import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparison import assert_rows
from tests.rows import INF, NAN, create_ledger_df, payment
from txnrisk.ledger.accounts import with_recipient_history
from txnrisk.operators.skew import HotKeys
from txnrisk.runtime import session_settings

HISTORY_COLUMNS = ["prior_count", "prior_amount", "steps_since_last"]


def brute_force_history(rows: list[dict], lookback_steps: int) -> list[tuple]:
    payments = [
        row for row in rows if row["nameDest"] is not None and row["step"] is not None
    ]
    history = {}
    for recipient, step in {(row["nameDest"], row["step"]) for row in payments}:
        ages_and_amounts = [
            (step - row["step"], row["amount"])
            for row in payments
            if row["nameDest"] == recipient
        ]
        window_amounts = [
            amount for age, amount in ages_and_amounts if 0 < age <= lookback_steps
        ]
        total = math.fsum(
            amount
            for amount in window_amounts
            if amount is not None and math.isfinite(amount)
        )
        history[recipient, step] = (
            len(window_amounts),
            total,
            min((age for age, _ in ages_and_amounts if age > 0), default=None),
        )
    return [(row["row_id"], *history[row["nameDest"], row["step"]]) for row in payments]


def generate_ledger(spark, recipient_expr: str, step_expr: str = "id % 700"):
    columns = [
        f"string({recipient_expr}) AS nameDest",
        f"int({step_expr}) AS step",
        "double(id) AS amount",
    ]
    return spark.range(30_000).selectExpr("id AS row_id", *columns)


@pytest.mark.parametrize(("busy_payments", "steps"), [(0, 24), (6000, 24), (6000, 1)])
def test_edge_cases_match_brute_force_with_and_without_skew(
    spark, busy_payments, steps
):
    # The accounts and payments are synthetic test data.
    rng = random.Random(0)
    recipients = (
        rng.choices([None, "", "c1", "C1", "C1 ", *map(str, range(30))], k=600)
        + ["busy"] * busy_payments
    )
    step_values = [
        None,
        -(2**31),
        -25,
        -1,
        0,
        1,
        2,
        24,
        25,
        26,
        49,
        50,
        300,
        2**31 - 2,
        2**31 - 1,
        *[25] * 10,
    ]
    amounts = [None, NAN, INF, -INF, 0.0, -0.0, -7.25, 0.5, 100.0]
    rows = [
        payment(
            row_id=rng.choice([None, 7, i, i]),
            nameDest=recipient,
            step=rng.choice(step_values),
        )
        | {"amount": rng.choice(amounts)}
        for i, recipient in enumerate(recipients)
    ]
    rows += rows[::10]

    ledger_df = create_ledger_df(spark, rows)
    assert len(HotKeys.find(ledger_df, ["nameDest"]).slices) == (
        1 if busy_payments else 0
    )
    history_df = with_recipient_history(ledger_df, "row_id", steps)
    assert_rows(
        history_df.select("row_id", *HISTORY_COLUMNS), brute_force_history(rows, steps)
    )


@pytest.mark.parametrize("rows", [[], [payment(nameDest=None), payment(step=None)]])
def test_result_is_empty_when_no_row_has_both_recipient_and_step(spark, rows):
    assert (
        with_recipient_history(create_ledger_df(spark, rows), "row_id").collect() == []
    )


def test_same_step_reversal_preserves_precision_of_prior_amount(spark):
    rows = [
        payment(step=step, amount=amount)
        for step, amount in [(1, 0.01), (2, 1e18), (2, -1e18), (3, 5.0)]
    ]
    last_step_df = with_recipient_history(
        create_ledger_df(spark, rows), "row_id"
    ).where("step = 3")
    assert_rows(last_step_df.select(HISTORY_COLUMNS), [(3, 0.01, 1)])


def test_preserves_input_columns(spark):
    ledger_df = generate_ledger(spark, "if(id % 3 = 0, 0, id % 1000)").selectExpr(
        "*", "-row_id AS hour", "1 AS received"
    )
    history_df = with_recipient_history(ledger_df, "row_id")
    assert history_df.columns == [
        "nameDest",
        "step",
        "row_id",
        "amount",
        "hour",
        "received",
        *HISTORY_COLUMNS,
    ]
    assert_rows(history_df.select(ledger_df.columns), ledger_df)


def test_unskewed_payments_are_shuffled_and_sorted_once(spark, capsys):
    with_recipient_history(generate_ledger(spark, "id % 1000"), "row_id").explain()
    plan = capsys.readouterr().out
    assert re.findall(r"\w*Join|\w*Exchange|Sort", plan) == ["Sort", "Exchange"]


@pytest.mark.parametrize("step", ["id % 700", "if(id % 3 = 0, 5, id % 700)"])
def test_hot_recipient_is_spread_across_partitions_without_sort_merge_join(
    spark, capsys, step
):
    ledger_df = generate_ledger(spark, "if(id % 3 = 0, 0, id % 1000)", step)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        history_df = with_recipient_history(ledger_df, "row_id")
        partition_sizes = (
            history_df.withColumn("task", spark_partition_id())
            .toPandas()
            .task.value_counts()
        )
        history_df.explain()
    assert partition_sizes.sum() == 30_000 and partition_sizes.max() < 2 * 30_000 / 8
    plan = capsys.readouterr().out
    assert (
        re.search("ShuffledHashJoin .* BuildRight", plan)
        and "SortMergeJoin" not in plan
    )


def test_recipient_is_treated_as_hot_well_below_average_partition_size(spark, capsys):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        with_recipient_history(
            generate_ledger(spark, "if(id % 10 = 0, 0, id)"), "row_id"
        ).explain()
    assert "ShuffledHashJoin" in capsys.readouterr().out
