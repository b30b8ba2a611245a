"""Test money trails and alert precedents (nearest neighbours) against brute-force references."""

import random

import numpy as np
import pytest

from tests.comparison import assert_matches_sql, assert_rows
from tests.folders import write_data_folder
from tests.rows import MODEL, create_df, create_ledger_df, payment
from txnrisk.functions.features import balance_errors
from txnrisk.model.precedents import find_precedents
from txnrisk.model.scoring import score
from txnrisk.model.store import load_model
from txnrisk.operators.succession import next_in_range
from txnrisk.plans.accounts import TRANSFER_MONEY_TRAILS_SQL, transfer_money_trails
from txnrisk.plans.scoring import alert_precedents
from txnrisk.schemas import FEATURES
from txnrisk.sources.data_folder import DataFolder


def test_next_in_range_searches_multiple_tree_levels(spark):
    rng = random.Random(0)
    rows = [
        {"key": rng.choice([0, 0, i % 40]), "moment": i, "value": rng.randrange(300)}
        for i in range(600)
    ]
    ranges = [(0, 1), (0, 100), (298, 300), (200, 300), (0, 300), (400, 500)]
    queries = [
        row | dict(zip(["low", "high"], rng.choice(ranges))) for row in rows[::2]
    ]

    expected = []
    for query in queries:
        later_rows = (
            row for row in rows[query["moment"] + 1 :] if row["key"] == query["key"]
        )
        if next_row := next(
            (
                row
                for row in later_rows
                if query["low"] <= row["value"] <= query["high"]
            ),
            None,
        ):
            expected.append((query["moment"], next_row["moment"]))
    input_dfs = [
        create_df(spark, records, "key int, moment int, value int, low int, high int")
        for records in (queries, rows)
    ]
    assert_rows(next_in_range(*input_dfs, ["key"], node_size=8), expected)


def test_long_trails_through_high_volume_account_match_reference_sql(spark, tmp_path):
    rng = random.Random(0)
    accounts = ["hub", "hub", "a", "b", "c"]
    amounts = [100.0, 100.0, 90.0, 89.99, 81.0, 95.0, 111.11]
    rows = [
        payment(
            type=rng.choice(["CASH_OUT", *["TRANSFER"] * 9]), step=rng.randrange(300)
        )
        | {
            "nameOrig": rng.choice(accounts),
            "nameDest": rng.choice(accounts),
            "amount": rng.choice(amounts),
        }
        for _ in range(1000)
    ]
    rows += [payment(type="TRANSFER", nameOrig="hub", nameDest="hub", step=50)] * 500
    data_path = write_data_folder(
        tmp_path,
        {"raw_transactions": [row | {"row_id": -i} for i, row in enumerate(rows)]},
    )
    assert_matches_sql(
        transfer_money_trails(spark, data_path), TRANSFER_MONEY_TRAILS_SQL, data_path
    )


def test_precedents_are_approximate_nearest_neighbours_with_exact_distances(
    spark, data_dir
):
    data = DataFolder(spark, data_dir)
    training_pdf = (
        data.training.withColumns(balance_errors()).toPandas().set_index("row_id")
    )
    feature_matrix = training_pdf[list(FEATURES)].to_numpy()
    stddevs = training_pdf[list(FEATURES)].std().to_numpy()
    precedents_by_alert = {}
    for row in alert_precedents(spark, data_dir).orderBy("position").collect():
        precedents_by_alert.setdefault(row.row_id, []).append(row)

    within_tolerance = []
    for alert in (
        score(data.ledger, load_model(spark, data.model_path))
        .where("prediction = 1")
        .collect()
    ):
        distances = np.linalg.norm(
            (feature_matrix - [alert[name] for name in FEATURES]) / stddevs, axis=1
        )
        candidates_pdf = training_pdf.assign(distance=distances)[
            training_pdf.type == alert.type
        ]
        rows = precedents_by_alert.pop(alert.row_id, [])
        assert [row.position for row in rows] == list(
            range(1, min(5, len(candidates_pdf)) + 1)
        )
        selected_pdf = candidates_pdf.loc[[row.precedent_row_id for row in rows]]
        assert selected_pdf.index.is_unique and list(selected_pdf.isFraud) == [
            row.precedent_label for row in rows
        ]
        assert [row.distance for row in rows] == pytest.approx(
            sorted(selected_pdf.distance)
        )
        within_tolerance += [
            row.distance <= 1.1 * best + 1e-12
            for row, best in zip(rows, sorted(candidates_pdf.distance))
        ]
    assert not precedents_by_alert and np.mean(within_tolerance) > 0.98


@pytest.mark.parametrize("copies", [0, 3, 500])
def test_identical_payments_are_precedents_with_zero_distance(spark, copies):
    large_payment = payment(amount=9000.0)
    precedents_df = find_precedents(
        create_ledger_df(spark, [large_payment] * 200),
        create_ledger_df(spark, [large_payment] * copies),
        MODEL,
    )
    expected = [
        (row_id, position + 1, 0.0)
        for row_id in range(200)
        for position in range(min(5, copies))
    ]
    assert_rows(precedents_df.select("row_id", "position", "distance"), expected)
