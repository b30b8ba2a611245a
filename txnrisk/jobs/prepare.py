"""Job 1: turn raw CSV files into a cleaned, deduplicated and balanced training set."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, count_if, expr

from txnrisk.ledger.balancing import LEGITIMATE_PER_FRAUD, ClassCounts, balance
from txnrisk.ledger.cleaning import clean
from txnrisk.operators.sampling import DEFAULT_SEED
from txnrisk.runtime import materialize
from txnrisk.schemas import LABEL_COLUMN
from txnrisk.sources import files
from txnrisk.sources.csv_files import write_csv
from txnrisk.sources.csv_lines import LandedDelivery, land_files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparationReport:
    """Counts of rows read, removed at each step, and written. Class counts are keyed by label."""

    malformed_lines: int
    rows_read: int
    columns: list[str]
    classes_read: dict[int, int]
    missing_values: dict[str, int]
    incomplete_removed: int
    duplicates_removed: int
    majority_target: int
    classes_written: dict[int, int]


@dataclass(frozen=True)
class PreparationResult:
    """The rows of the training set with their `line_id`, the landed input, and the report."""

    rows: DataFrame
    landing: LandedDelivery
    report: PreparationReport


def prepare(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    landing_path: str,
    ratio: float = LEGITIMATE_PER_FRAUD,
    seed: int = DEFAULT_SEED,
) -> PreparationResult:
    """Ingest the CSV files at `input_path` and run `prepare_from_landing`. Extra columns pass through as strings.

    Typed records and quarantined lines are written to `landing_path`.
    """
    files.require_disjoint_paths(spark, input_path, output_path, landing_path)
    return prepare_from_landing(
        land_files(spark, input_path, landing_path), output_path, ratio, seed
    )


def prepare_from_landing(
    landing: LandedDelivery,
    output_path: str,
    ratio: float = LEGITIMATE_PER_FRAUD,
    seed: int = DEFAULT_SEED,
) -> PreparationResult:
    """Overwrite `output_path` with the training set, as CSV with a header row and the label column last.

    If the classes cannot be balanced, the job fails before modifying the existing training set.
    """
    balanced_rows, class_counts = balance(
        materialize(clean(landing.records, "line_id"), "cleaned"),
        "line_id",
        ratio,
        seed,
    )
    write_csv(balanced_rows.drop("line_id"), output_path, "training-set")

    report = _build_preparation_report(landing, class_counts)
    log.info("prepared %s: %s", output_path, report)
    return PreparationResult(balanced_rows, landing, report)


def _build_preparation_report(
    landing: LandedDelivery, cleaned_counts: ClassCounts
) -> PreparationReport:
    is_well_formed = expr("status = 'ok'")
    counts = landing.stored.agg(
        count_if(~is_well_formed),
        count_if(is_well_formed),
        call_function("count", *landing.columns),
        expr(f"map(0, count_if({LABEL_COLUMN} = 0), 1, count_if({LABEL_COLUMN} = 1))"),
        *map(F.count, landing.columns),
    )
    malformed_count, row_count, complete_count, class_counts, *non_null_counts = (
        counts.first()
    )
    return PreparationReport(
        malformed_lines=malformed_count,
        rows_read=row_count,
        columns=landing.schema.names,
        classes_read=class_counts,
        missing_values={
            name: row_count - count
            for name, count in zip(landing.schema.names, non_null_counts)
        },
        incomplete_removed=row_count - complete_count,
        duplicates_removed=complete_count - cleaned_counts.transactions,
        majority_target=cleaned_counts.majority_target,
        classes_written={0: cleaned_counts.majority_target, 1: cleaned_counts.frauds},
    )
