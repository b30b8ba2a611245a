"""Balance classes by undersampling: keep all frauds and sample an exact number of legitimate payments."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor

from txnrisk.functions.features import is_fraud
from txnrisk.operators.sampling import DEFAULT_SEED, exact_sample_condition
from txnrisk.schemas import LABEL_COLUMN

# A training set is 60% legitimate and 40% fraud.
LEGITIMATE_PER_FRAUD = 1.5
TRAINING_FRAUD_SHARE = 1 / (1 + LEGITIMATE_PER_FRAUD)


@dataclass(frozen=True)
class ClassCounts:
    """Total and per-class row counts, with the target number of legitimate rows after undersampling."""

    transactions: int
    frauds: int
    legitimate: int
    majority_target: int
    can_balance: bool


def with_majority_target(
    counts: DataFrame, ratio: float = LEGITIMATE_PER_FRAUD
) -> DataFrame:
    """Add `majority_target` and `can_balance`, derived from the `frauds` and `legitimate` counts."""
    targets = counts.withColumn("majority_target", floor(col("frauds") * ratio))
    return targets.withColumn(
        "can_balance", expr("frauds > 0 AND legitimate >= greatest(majority_target, 1)")
    )


def count_classes(df: DataFrame, ratio: float = LEGITIMATE_PER_FRAUD) -> DataFrame:
    """Return a single row with the fields of `ClassCounts`."""
    counts = df.selectExpr(
        "count(*) AS transactions",
        f"count_if({LABEL_COLUMN} = 1) AS frauds",
        f"count_if({LABEL_COLUMN} = 0) AS legitimate",
    )
    return with_majority_target(counts, ratio)


def move_label_last(df: DataFrame) -> DataFrame:
    """Move the label column to the end to match the training set schema."""
    return df.selectExpr(f"* EXCEPT ({LABEL_COLUMN})", LABEL_COLUMN)


def balance(
    df: DataFrame,
    id_column: str,
    ratio: float = LEGITIMATE_PER_FRAUD,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, ClassCounts]:
    """Return all frauds and a uniform sample of `ratio` legitimate rows per fraud, plus the input's class counts.

    The label column is moved last, and rows with a null or unknown label are dropped. `id_column` must be unique.
    Raises `ValueError` if a class is missing or there are too few legitimate rows.
    """
    counts = ClassCounts(**count_classes(df, ratio).first().asDict())
    if not counts.can_balance:
        raise ValueError(
            f"cannot balance {counts.frauds} frauds with {counts.legitimate} legitimate payments"
        )
    is_legitimate = col(LABEL_COLUMN) == 0
    is_sampled = exact_sample_condition(
        df.filter(is_legitimate),
        [id_column],
        counts.majority_target,
        population=counts.legitimate,
        seed=seed,
    )
    return move_label_last(df.filter(is_fraud() | (is_legitimate & is_sampled))), counts
