"""Tests that compare fitted models with a reference solver minimising the same objective."""

import logging

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

from tests.comparison import assert_rows
from tests.exact_fit import ReferenceLogisticRegression, roc_auc
from tests.rows import (
    MODEL,
    NAN,
    create_df,
    generate_training_payments,
    create_ledger_df,
    payment,
    make_scored_row,
    sigmoid,
)
from txnrisk.functions.features import balance_errors, is_labelled, is_scorable
from txnrisk.model import store
from txnrisk.model.calibration import apply_calibration_map
from txnrisk.model.challenger import fit_forest, score_with_forest
from txnrisk.model.encoding import (
    compare_type_vocabularies,
    encode,
    fit_type_labels,
    unscorable,
)
from txnrisk.model.joint_fit import (
    FITS_PER_SCAN,
    Fit,
    count_labels_by_part,
    fit_jointly,
)
from txnrisk.model.logistic import LogisticModel
from txnrisk.model.scoring import score, score_with_pipeline, with_contributions
from txnrisk.model.training import Recipe, fit_logistic, fit_pipeline
from txnrisk.model.validation import backtest_by_week, cross_validate
from txnrisk.plans import training as queries
from txnrisk.schemas import FEATURES, SCORED_SCHEMA
from txnrisk.sources.data_folder import DataFolder
from txnrisk.sources.folder_table import FolderTable


@pytest.fixture
def data(spark, data_dir):
    return DataFolder(spark, data_dir)


def collect_sorted(df):
    return df.orderBy("row_id").collect()


def assert_close(actual_rows, expected, column="fraud_probability"):
    assert (
        np.abs(np.array([row[column] for row in actual_rows]) - expected).mean() < 0.005
    )


def test_training_job_fits_on_train_split_only(spark, data):
    rows = collect_sorted(data.training)
    scored_rows = collect_sorted(queries.train_fraud_model(spark, data.root))
    assert [(row.row_id, row.label) for row in scored_rows] == [
        (row.row_id, row.isFraud) for row in rows
    ]
    assert all(row.prediction == (row.fraud_probability > 0.5) for row in scored_rows)

    train_rows = [
        row for row, scored_row in zip(rows, scored_rows) if scored_row.split == "train"
    ]
    assert len(train_rows) == pytest.approx(0.8 * len(rows), abs=2 * len(rows) ** 0.5)
    assert_close(
        scored_rows, ReferenceLogisticRegression(train_rows).probabilities(rows)
    )

    holdout_scores = np.array(
        [
            (row.label, row.prediction, row.fraud_probability)
            for row in scored_rows
            if row.split == "test"
        ]
    )
    preview = queries.holdout_preview(spark, data.root).collect()
    assert len(preview) == 10 and all(
        np.isclose(holdout_scores, row).all(axis=1).any() for row in preview
    )


def test_reported_weights_minimise_objective(spark, data):
    reference_model = ReferenceLogisticRegression(data.training.collect())
    report = queries.logistic_fit_weights(spark, data.root).collect()
    terms = [
        *FEATURES,
        *(f"type={label}" for label in reference_model.types),
        "intercept",
    ]
    assert_rows(
        [(row.term, row.feature_stddev) for row in report],
        zip(terms, [*reference_model.deviations.tolist(), None]),
    )
    assert all(
        row.objective == pytest.approx(reference_model.objective, rel=1e-4)
        for row in report
    )


def test_top_suspects_and_exported_scores_match_reference_model(spark, data):
    payments = collect_sorted(data.ledger.filter(is_scorable()))
    expected = ReferenceLogisticRegression(data.training.collect()).probabilities(
        payments
    )
    assert_close(collect_sorted(queries.mllib_model_scores(spark, data.root)), expected)

    expected_by_id = {
        row.row_id: probability for row, probability in zip(payments, expected)
    }
    suspects = (
        queries.top_fraud_suspects(spark, data.root).orderBy("position").collect()
    )
    assert [row.position for row in suspects] == list(range(1, 21))
    assert suspects == sorted(
        suspects, key=lambda row: (row.fraud_probability, row.row_id), reverse=True
    )
    assert all(
        row.fraud_probability == pytest.approx(expected_by_id.pop(row.row_id), abs=0.01)
        for row in suspects
    )
    assert max(expected_by_id.values()) <= suspects[-1].fraud_probability + 0.01


def test_class_weighted_model_matches_weighted_reference_model(spark, data):
    rows = collect_sorted(data.ledger.filter(is_labelled()))
    scored_rows = collect_sorted(queries.class_weighted_model(spark, data.root))
    assert [row.row_id for row in scored_rows] == [row.row_id for row in rows]
    assert_close(
        scored_rows,
        ReferenceLogisticRegression(rows, fraud_share=0.4).probabilities(rows),
    )


def test_cross_validation_matches_separate_fits(spark, data):
    rows = data.training.collect()
    report = queries.cross_validate_penalty(spark, data.root).collect()
    assert len(report) == 6 and [row for row in report if row.best] == [
        min(report, key=lambda row: row.log_loss)
    ]
    for reg_param, l1_ratio, transaction_count, loss, _ in report:
        total_loss = 0
        for fold in range(5):
            reference_model = ReferenceLogisticRegression(
                [row for row in rows if row.row_id % 5 != fold], reg_param, l1_ratio
            )
            total_loss += reference_model.losses(
                [row for row in rows if row.row_id % 5 == fold]
            ).sum()
        assert transaction_count == len(rows) and loss == pytest.approx(
            total_loss / len(rows), rel=1e-3
        )


def test_backtest_matches_separate_fits(spark, data):
    rows = data.training.collect()
    report = sorted(queries.walk_forward_backtest(spark, data.root).collect())
    assert [row.week for row in report] == sorted(
        {(row.step - 1) // 168 + 1 for row in rows}
    )[1:]
    for week, *counts, loss in report:
        train_rows = [row for row in rows if row.step <= (week - 1) * 168]
        holdout_rows = [
            row for row in rows if (week - 1) * 168 < row.step <= week * 168
        ]
        assert counts == [
            len(train_rows),
            len(holdout_rows),
            sum(row.isFraud for row in holdout_rows),
        ]
        assert loss == pytest.approx(
            ReferenceLogisticRegression(train_rows).losses(holdout_rows).mean(),
            rel=1e-3,
        )


def test_forest_outperforms_logistic_model_on_holdout(spark, data, caplog):
    caplog.set_level(logging.INFO, queries.__name__)
    rows = collect_sorted(data.training)
    scored_rows = collect_sorted(queries.tree_ensemble_challenger(spark, data.root))
    holdout_rows = [row for row in rows if row.row_id % 5 == 0]
    train_rows = [row for row in rows if row.row_id % 5]
    assert [row.row_id for row in scored_rows] == [row.row_id for row in holdout_rows]
    assert_close(
        scored_rows,
        ReferenceLogisticRegression(train_rows).probabilities(holdout_rows),
        "logistic_probability",
    )

    _, labels, forest_scores, logistic_scores = map(np.array, zip(*scored_rows))
    losses = [
        -np.log(np.where(labels, scores, 1 - scores)).mean()
        for scores in (forest_scores, logistic_scores)
    ]
    assert (
        losses[0] < losses[1]
        and roc_auc(labels, forest_scores) > roc_auc(labels, logistic_scores) - 0.02
    )
    logged_metrics = [
        record.args for record in caplog.records if record.name == queries.__name__
    ]
    aucs = [roc_auc(labels, scores) for scores in (forest_scores, logistic_scores)]
    assert_rows(
        logged_metrics, zip(["challenger", "logistic"], map(float, losses), aucs)
    )


def test_high_cardinality_type_column_is_encoded_fitted_and_scored(spark):
    payments = generate_training_payments(7000, 0.4)
    for row in payments[:3000]:
        row["type"] = f"typo {row['row_id']}"
    ledger_df = create_ledger_df(spark, payments)
    labels = fit_type_labels(ledger_df)
    index_by_label = {label: index for index, label in enumerate(labels)}
    assert_rows(
        compare_type_vocabularies(ledger_df, ledger_df).select("type", "type_index"),
        index_by_label.items(),
    )
    one_hot_index_df = encode(ledger_df, labels).selectExpr(
        "type", "int(array_position(slice(features, 9, 9999), 1D)) - 1"
    )
    assert_rows(one_hot_index_df.distinct(), index_by_label.items())

    config = Recipe(0.01, 0.2, max_iterations=100)
    single_part_df = ledger_df.selectExpr("*", "0 AS part")
    (joint_model,) = fit_jointly(
        single_part_df,
        count_labels_by_part(single_part_df),
        [Fit(config, [0], start=MODEL)],
    )
    separate_model = fit_logistic(ledger_df, config)
    assert sum(map(bool, joint_model.type_weights.values())) > len(labels) / 2
    assert joint_model.type_weights == pytest.approx(
        separate_model.type_weights, abs=0.02
    )
    contributions_df = (
        with_contributions(ledger_df, joint_model)
        .select("type", "contributions.type")
        .distinct()
    )
    assert_rows(contributions_df, joint_model.type_weights.items())
    assert score_with_forest(
        ledger_df, fit_forest(ledger_df, trees=2, depth=3)
    ).count() == len(payments)


def test_backtest_covers_all_weeks_when_exceeding_fits_per_scan(spark):
    num_weeks = FITS_PER_SCAN + 3
    payments = generate_training_payments(200 + num_weeks, 0.4)
    ledger_df = create_ledger_df(
        spark,
        [row | {"step": 1 + 1680 * max(0, row["row_id"] - 199)} for row in payments],
    )
    report, (*train_rows, last_row) = sorted(
        backtest_by_week(ledger_df).collect()
    ), collect_sorted(ledger_df)
    assert [row.train_rows for row in report] == list(range(200, 200 + num_weeks))
    assert report[-1].log_loss == pytest.approx(
        ReferenceLogisticRegression(train_rows).losses([last_row]).mean(), rel=1e-3
    )


def test_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr("txnrisk.model.joint_fit._MAX_SCANS", 1)
    with pytest.raises(ArithmeticError, match="still move"):
        cross_validate(
            create_ledger_df(spark, generate_training_payments(300, 0.4)), "row_id"
        )


def test_fit_requires_both_classes_in_valid_rows(spark):
    with pytest.raises(ValueError, match="both labels"):
        fit_logistic(
            create_ledger_df(
                spark, [payment(), payment(isFraud=2), payment(isFraud=1, amount=NAN)]
            )
        )
    with pytest.raises(ValueError, match="both labels"):
        cross_validate(
            create_ledger_df(spark, [payment(isFraud=1), *[payment()] * 9]), "row_id"
        )


@pytest.mark.parametrize("only_type", [None, "PAYMENT"])
def test_constant_features_get_zero_weight(spark, only_type):
    ledger_df = create_ledger_df(
        spark,
        [
            row | {"type": only_type, "step": 5}
            for row in generate_training_payments(300, 0.4)
        ],
    )
    for model in (
        fit_logistic(ledger_df),
        cross_validate(ledger_df, "row_id").best_model,
    ):
        assert model.feature_weights["step"] == 0 and not any(
            model.type_weights.values()
        )
        assert any(model.coefficients)


def test_scores_match_logistic_formula(spark):
    margins = {"TRANSFER": 1.0, "PAYMENT": -1.0, "transfer": 0.0, None: 0.0}
    rows = [
        *(payment(type=payment_type, amount=3000.0) for payment_type in margins),
        payment(oldbalanceDest=NAN),
    ]
    expected = [
        (margin, sigmoid(margin), float(margin > 0)) for margin in margins.values()
    ] + [(None, None, None)]
    assert_rows(
        score(create_ledger_df(spark, rows), MODEL).select(
            "margin", "fraud_probability", "prediction"
        ),
        expected,
    )


def test_types_are_indexed_by_frequency_and_then_by_code_point(spark):
    labels = fit_type_labels(
        create_ledger_df(
            spark,
            [
                payment(type=payment_type)
                for payment_type in ["b", "a", "Z", "c", "c", None]
            ],
        )
    )
    assert labels == ("c", "Z", "a", "b")


def test_encode_filters_or_raises_on_unscorable_rows(spark):
    ledger_df = create_ledger_df(
        spark, [payment(), payment(amount=NAN), payment(step=None)]
    )
    assert_rows(encode(ledger_df, ["PAYMENT"]).select("row_id"), [(0,)])
    assert_rows(unscorable(ledger_df).select("row_id"), [(1,), (2,)])
    with pytest.raises(PySparkException, match="unscorable payment"):
        encode(ledger_df, ["PAYMENT"], fail_on_unscorable=True).collect()


def test_save_overwrites_existing_model_in_either_format(spark, tmp_path):
    path = str(tmp_path / "model")
    pipeline_model = fit_pipeline(
        create_ledger_df(spark, generate_training_payments(200, 0.4))
    )
    store.save_model(spark, MODEL, path)
    store.save_mllib_model(spark, pipeline_model, path)
    assert (
        store.load_model(spark, path).coefficients
        == LogisticModel.from_mllib(pipeline_model).coefficients
    )
    with pytest.raises(ValueError, match="no versions"):
        store.add_model_version(spark, MODEL, path)

    newer_model = LogisticModel(
        ("it's", "", "É"), (1e-300, 0.1 + 0.2, *range(9)), -1 / 3, model_id=5
    )
    store.save_model(spark, newer_model, path)
    store.add_model_version(spark, MODEL, path)
    assert store.load_model(spark, path) == newer_model and store.load_model_versions(
        spark, path
    ) == [MODEL, newer_model]


def test_save_preserves_existing_model_on_failure_and_rejects_non_model_table(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "model")
    table = FolderTable(spark, str(tmp_path / "scored"), SCORED_SCHEMA)
    table.append(create_df(spark, [make_scored_row()], SCORED_SCHEMA))
    with pytest.raises(FileExistsError):
        store.save_model(spark, MODEL, table.path)
    with pytest.raises(ValueError, match="no model"):
        store.add_model_version(spark, MODEL, table.path)
    assert_rows(table.read(), [make_scored_row().values()])

    store.save_model(spark, MODEL, path)
    original_as_row = store._as_row
    monkeypatch.setattr(
        store,
        "_as_row",
        lambda *args: original_as_row(*args).filter("raise_error('disk full') IS NULL"),
    )
    with pytest.raises(PySparkException, match="disk full"):
        store.save_model(spark, LogisticModel((), (0.0,) * 8, 1.0), path)
    assert store.load_model(spark, path) == MODEL


@pytest.mark.parametrize("unknown_types", ["keep", "error"])
def test_imported_mllib_model_matches_pipeline_scores(spark, tmp_path, unknown_types):
    ledger_df = create_ledger_df(spark, generate_training_payments(200, 0.4))
    stages = [
        StringIndexer(inputCol="type", outputCol="index", handleInvalid=unknown_types),
        OneHotEncoder(inputCol="index", outputCol="kinds"),
        VectorAssembler(inputCols=[*FEATURES, "kinds"], outputCol="features"),
        LogisticRegression(labelCol="isFraud", maxIter=5),
    ]
    pipeline_model = Pipeline(stages=stages).fit(
        ledger_df.withColumns(balance_errors())
    )
    pipeline_model.save(str(tmp_path / "model"))

    expected_df = score_with_pipeline(ledger_df, pipeline_model)
    assert_rows(
        score(ledger_df, store.load_model(spark, str(tmp_path / "model"))).select(
            expected_df.columns
        ),
        expected_df,
    )


@pytest.mark.parametrize(
    ("labels", "weights"),
    [(("a", "a"), [0.0] * 10), (("a",), [0.0] * 8), ((), [NAN] * 8)],
)
def test_rejects_invalid_model(labels, weights):
    with pytest.raises(ValueError):
        LogisticModel(labels, tuple(weights), 0.0)


def test_calibration_forward_fills_gaps_in_map(spark):
    entries = [
        {"score_permille": permille, "calibrated_probability": permille / 1e4}
        for permille in (100, 900)
    ]
    calibration_df = create_df(
        spark, entries, "score_permille int, calibrated_probability double"
    )
    expected = {0.0: 0.01, 0.899: 0.01, 0.9: 0.09, 1.0: 0.09, NAN: None}
    scores_df = create_df(
        spark,
        [{"fraud_probability": probability} for probability in expected],
        "fraud_probability double",
    )
    assert_rows(apply_calibration_map(scores_df, calibration_df), expected.items())
