"""Test cleaning, class balancing, splitting and estimates against handwritten cases and brute-force results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.comparison import assert_rows
from tests.exact_fit import roc_auc
from tests.rows import INF, NAN, create_ledger_df, payment
from txnrisk.functions.features import is_labelled
from txnrisk.ledger import estimates
from txnrisk.ledger.anomalies import score_anomalies
from txnrisk.ledger.balancing import balance
from txnrisk.ledger.cleaning import clean
from txnrisk.plans import accounts, ledger, reports
from txnrisk.schemas import SCORED_SCHEMA
from txnrisk.sources.data_folder import DataFolder


def test_clean_deduplicates_to_first_complete_row(spark):
    rows = [
        payment(nameDest=None),
        payment(newbalanceDest=NAN),
        payment(nameDest=""),
        payment(isFraud=1, nameDest="C9"),
        payment(type="payment"),
        payment(amount=INF),
    ]
    assert_rows(
        clean(create_ledger_df(spark, rows), "row_id").select("row_id"),
        [(2,), (4,), (5,)],
    )


def test_balance_floors_majority_target_and_drops_invalid_labels(spark):
    labels = [1] * 3 + [0] * 10 + [None, 2]
    balanced_df, class_sizes = balance(
        create_ledger_df(spark, [payment(isFraud=label) for label in labels]), "row_id"
    )
    assert class_sizes.majority_target == 4 and balanced_df.columns[-1] == "isFraud"
    assert Counter(row.isFraud for row in balanced_df.collect()) == {1: 3, 0: 4}


@pytest.mark.parametrize("labels", [[], [0, 0], [1, 1], [1] * 4 + [0] * 5])
def test_balance_requires_enough_rows_in_both_classes(spark, labels):
    with pytest.raises(ValueError, match="cannot balance"):
        balance(
            create_ledger_df(spark, [payment(isFraud=label) for label in labels]),
            "row_id",
        )


def test_undersampling_keeps_all_fraud_rows_and_preserves_values(spark, data_dir):
    sample_df = ledger.undersample_majority(spark, data_dir)
    source_by_id = {
        row.row_id: row
        for row in DataFolder(spark, data_dir)
        .ledger.select(sample_df.columns)
        .collect()
    }
    fraud_count = sum(row.isFraud == 1 for row in source_by_id.values())

    sampled_rows = sample_df.collect()
    assert Counter(row.isFraud for row in sampled_rows) == {
        1: fraud_count,
        0: fraud_count * 3 // 2,
    }
    assert_rows(
        sampled_rows,
        [source_by_id[row_id] for row_id in {row.row_id for row in sampled_rows}],
    )


def test_train_test_split_covers_all_rows_and_is_independent_of_label(spark, data_dir):
    split_rows = ledger.train_test_split(spark, data_dir).collect()
    assert_rows(
        [row[:2] for row in split_rows],
        DataFolder(spark, data_dir).ledger.select("row_id", "isFraud"),
    )
    for label, class_size in Counter(row.isFraud for row in split_rows).items():
        train_count = sum(
            row.split == "train" for row in split_rows if row.isFraud == label
        )
        assert abs(train_count - 0.8 * class_size) <= 2 * math.sqrt(class_size) + 5


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    amounts_by_group = defaultdict(list)
    for row in DataFolder(spark, data_dir).ledger.orderBy("amount").collect():
        if row.amount is not None and math.isfinite(row.amount):
            amounts_by_group[row.type, row.isFraud].append(row.amount)

    quantile_rows = accounts.approx_amount_quantiles(spark, data_dir).collect()
    assert len(quantile_rows) == 5 * len(amounts_by_group)
    for row in quantile_rows:
        amounts = amounts_by_group[row.type, row.isFraud]
        rank = len(amounts) * row.percent / 100
        tolerance = 0.001 * len(amounts) + 1
        assert row.transactions == len(amounts) and row.amount in amounts
        assert (
            bisect_left(amounts, row.amount) + 1 - tolerance
            <= rank
            <= bisect_right(amounts, row.amount) + tolerance
        )


def test_approx_distinct_accounts_is_exact_at_low_cardinality(spark, data_dir):
    rows_by_day = defaultdict(list)
    for row in DataFolder(spark, data_dir).ledger.filter("step IS NOT NULL").collect():
        rows_by_day[(row.step - 1) // 24 + 1].append(row)
        rows_by_day[None].append(row)
    expected = [
        (
            day,
            len(rows),
            *(
                len({row[name] for row in rows} - {None})
                for name in ("nameOrig", "nameDest")
            ),
        )
        for day, rows in rows_by_day.items()
    ]
    assert_rows(accounts.approx_distinct_accounts(spark, data_dir), expected)


def test_account_estimates_are_accurate_at_high_cardinality_and_ignore_duplicates(
    spark,
):
    columns = [
        "int(id % 48 + 1) AS step",
        "string(id) AS nameOrig",
        "string(NULL) AS nameDest",
    ]
    df = spark.range(400_000).selectExpr(*columns)
    baseline_rows = estimates.estimate_active_accounts(df).collect()
    assert all(
        row.senders == pytest.approx(row.transactions, rel=0.05) and row.recipients == 0
        for row in baseline_rows
    )

    actual_df = estimates.estimate_active_accounts(df.union(df).repartition(5))
    assert_rows(
        actual_df.select("ledger_day", "senders"),
        [(row.ledger_day, row.senders) for row in baseline_rows],
    )


def test_heavy_hitter_recipients_are_within_error_bounds(spark, data_dir):
    counts = Counter(
        row.nameDest
        for row in DataFolder(spark, data_dir).ledger.collect()
        if row.nameDest is not None
    )
    total = counts.total()
    heavy_hitters = accounts.approx_heavy_recipients(spark, data_dir).collect()
    assert {row.nameDest for row in heavy_hitters} >= {
        recipient for recipient, count in counts.items() if count >= 0.002 * total
    }
    for recipient, estimate, reported_total in heavy_hitters:
        assert (
            counts[recipient] >= 0.0015 * total
            and abs(estimate - counts[recipient]) <= 0.0005 * total
        )
        assert reported_total == total


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    recipient_expr = """CASE WHEN id % 3 = 1 THEN 'huge' WHEN id % 498 = 0 THEN 'just enough' WHEN id % 699 = 2 THEN 'too few'
                   ELSE string(id) END AS nameDest"""
    heavy_hitters = estimates.estimate_heavy_recipients(
        spark.range(1_000_000).selectExpr(recipient_expr)
    ).collect()
    assert {row.nameDest: row.transactions for row in heavy_hitters} == pytest.approx(
        {"huge": 333_333, "just enough": 2009}, abs=500
    )


@pytest.mark.parametrize(
    "name",
    ["approx_amount_quantiles", "approx_distinct_accounts", "approx_heavy_recipients"],
)
def test_empty_ledger_returns_no_estimates(spark, empty_dir, name):
    assert getattr(accounts, name)(spark, empty_dir).collect() == []


def test_amount_anomalies_are_relative_to_transaction_type(spark):
    typical_payments = [payment(amount=100.0)] * 200 + [
        payment(type="TRANSFER", amount=9e6)
    ] * 200
    rows = [payment(amount=9e6), payment(amount=NAN), *typical_payments]
    outlier, unscorable, *inliers = (
        score_anomalies(create_ledger_df(spark, rows), "row_id")
        .orderBy("row_id")
        .collect()
    )
    assert (
        outlier.anomaly_score > 10 * max(row.anomaly_score for row in inliers)
        and outlier.rarest_trait == "size"
    )
    assert unscorable.anomaly_score is None and unscorable.rarest_trait is None


def test_anomaly_scores_detect_fraud_without_labels(spark, sample_dir):
    labelled_df = DataFolder(spark, sample_dir).ledger.filter(is_labelled())
    scores_df = score_anomalies(
        labelled_df.drop("isFraud", "isFlaggedFraud"), "row_id"
    ).select("row_id", "anomaly_score")
    assert (
        roc_auc(
            *zip(
                *labelled_df.join(scores_df, "row_id")
                .select("isFraud", "anomaly_score")
                .collect()
            )
        )
        > 0.8
    )


def test_full_table_sample_has_zero_margin_of_error(spark, odd_dir, empty_dir):
    total, fraud_count, fraud_rate, _ = reports.fraud_kpis(spark, odd_dir).first()
    assert_rows(
        reports.sampled_kpi_estimates(spark, odd_dir),
        [(total, total, fraud_rate, float(fraud_count), 0.0)],
    )
    assert_rows(
        reports.sampled_kpi_estimates(spark, empty_dir), [(0, 0, 0.0, 0.0, 0.0)]
    )
