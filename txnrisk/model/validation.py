"""Evaluate training configurations on held-out data."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
)

from txnrisk.functions.constants import constant, create_literal_df, lookup_index
from txnrisk.functions.features import is_fraud, is_labelled
from txnrisk.functions.figures import row_count
from txnrisk.functions.periods import STEPS_PER_WEEK, ledger_period
from txnrisk.model.joint_fit import Fit, count_labels_by_part, fit_jointly
from txnrisk.model.logistic import LogisticModel
from txnrisk.model.scoring import score_with_selected_model
from txnrisk.model.training import (
    DEFAULT_TRAINING_CONFIG,
    LabelCounts,
    Recipe,
    log_loss,
)
from txnrisk.schemas import BIGINT, BOOLEAN, DOUBLE, schema_of

PENALTY_GRID = tuple(
    Recipe(strength, l1_share)
    for strength, l1_share in product((0.01, 0.03, 0.1), (0.0, 0.8))
)

_PENALTY_REPORT_SCHEMA = schema_of(
    strength=DOUBLE, l1_share=DOUBLE, transactions=BIGINT, log_loss=DOUBLE, best=BOOLEAN
)


@dataclass(frozen=True)
class CrossValidationResult:
    """The held-out log loss of each config, and the best model refitted on all rows."""

    report: DataFrame
    best_model: LogisticModel


def cross_validate(
    payments: DataFrame,
    id_column: str,
    configs: Sequence[Recipe] = PENALTY_GRID,
    n_folds: int = 5,
) -> CrossValidationResult:
    """Run k-fold cross-validation on the labelled rows for each config. A row's fold is its id modulo `n_folds`.

    Fails unless every training set contains both classes.
    """
    labelled = payments.filter(is_labelled()).withColumn(
        "part", pmod(id_column, lit(n_folds)).cast("int")
    )
    counts = count_labels_by_part(labelled)
    # Each config's last fit uses all folds, so refitting the best one needs no extra scans.
    training_folds = [
        [fold for fold in range(n_folds) if fold != held_out]
        for held_out in range(n_folds + 1)
    ]
    specs = [Fit(config, folds) for config, folds in product(configs, training_folds)]
    models = fit_jointly(labelled, counts, specs)

    exploded = labelled.withColumn(
        "recipe", explode(sequence(lit(0), lit(len(configs) - 1)))
    )
    scored = score_with_selected_model(
        exploded, models, expr(f"recipe * {n_folds + 1} + part")
    )
    losses = dict(scored.groupBy("recipe").agg(avg(log_loss())).collect())
    best_index = min(sorted(losses), key=losses.get)

    n_rows = specs[-1].size(counts).rows
    report = [
        dict(
            zip(
                _PENALTY_REPORT_SCHEMA.names,
                (config.strength, config.l1_share, n_rows, losses[i], i == best_index),
            )
        )
        for i, config in enumerate(configs)
    ]
    best_model = models[best_index * (n_folds + 1) + n_folds]
    return CrossValidationResult(
        create_literal_df(payments.sparkSession, report, _PENALTY_REPORT_SCHEMA),
        best_model,
    )


def backtest_by_week(
    payments: DataFrame, config: Recipe = DEFAULT_TRAINING_CONFIG
) -> DataFrame:
    """Run an expanding-window backtest, measuring each week's log loss with a model fitted on all prior weeks.

    A week is skipped unless its training data contains both classes.
    """
    labelled = payments.filter(is_labelled()).withColumn(
        "part", ledger_period(STEPS_PER_WEEK)
    )
    counts = count_labels_by_part(labelled)
    first_week = min(counts, default=0)
    train_counts = dict(zip(counts, accumulate(counts.values(), initial=LabelCounts())))
    specs = {
        week: Fit(config, range(first_week, week))
        for week in counts
        if train_counts[week].has_both_labels
    }
    models = fit_jointly(labelled, counts, list(specs.values()))

    test_df = labelled.withColumn(
        "fit", lookup_index(specs, "int", col("part"))
    ).filter("fit IS NOT NULL")
    train_rows = get(
        constant([train_counts[week].rows for week in specs], "array<bigint>"), "fit"
    )
    return (
        score_with_selected_model(test_df, models, col("fit"))
        .groupBy(col("part").alias("week"), train_rows.alias("train_rows"))
        .agg(
            row_count("test_rows"),
            count_if(is_fraud()).alias("test_frauds"),
            avg(log_loss()).alias("log_loss"),
        )
    )
