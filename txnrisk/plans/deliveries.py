"""CSV batch ingestion queries, from schema inference and profiling to the end-to-end pipeline."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.jobs import upkeep
from txnrisk.jobs.end_to_end import run_all
from txnrisk.jobs.prepare import prepare_from_landing
from txnrisk.ledger.profile import profile_columns
from txnrisk.plans import shared_sql as sql
from txnrisk.runtime import scratch_path
from txnrisk.schemas import DOUBLE, INT, LEDGER_SCHEMA, TRAINING_SET_SCHEMA
from txnrisk.sources.csv_files import MISSING_TOKENS, read_csv, write_csv
from txnrisk.sources.csv_lines import LandedDelivery, infer_column_types, land_lines
from txnrisk.sources.data_folder import DataFolder
from txnrisk.sources.folder_table import FolderTable

_NUMBER_PATTERNS = {
    INT: r" *[+-]?\d+ *",
    DOUBLE: r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *",
}

_CELLS_SQL = f"""(
    SELECT line_id, file_name,
           [CASE WHEN cell NOT IN {MISSING_TOKENS} THEN cell END FOR cell IN
            [if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell) FOR cell IN
             regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]] AS cells
    FROM raw_csv_lines WHERE trim(line, ' ') != '' AND line != '{",".join(LEDGER_SCHEMA.names)}')"""


def _parsed_lines_sql() -> str:
    exprs, error_conditions = {}, []
    for index, field in enumerate(LEDGER_SCHEMA, 1):
        exprs[field.name] = cell = f"cells[{index}]"
        if field.dataType in _NUMBER_PATTERNS:
            is_numeric = (
                f"regexp_full_match({cell}, '{_NUMBER_PATTERNS[field.dataType]}')"
            )
            exprs[field.name] = (
                f"if({is_numeric}, try_cast({cell} AS {field.dataType.simpleString()}), NULL)"
            )
            error_conditions.append(
                f"{cell} IS NOT NULL AND {exprs[field.name]} IS NULL"
            )
    return f"""
        SELECT line_id,
               CASE WHEN len(cells) != {len(LEDGER_SCHEMA)} THEN 'bad_cell_count'
                    WHEN {" OR ".join(error_conditions)} THEN 'bad_number' ELSE 'ok' END AS status,
               {", ".join(f"if(status = 'ok', {expr}, NULL) AS {name}" for name, expr in exprs.items())}
        FROM {_CELLS_SQL}"""


def _land_delivery(spark: SparkSession, data_dir: str) -> LandedDelivery:
    return land_lines(
        DataFolder(spark, data_dir).csv_lines, scratch_path(spark, "landing")
    )


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batch into a typed table, quarantine malformed lines and return each line's parse result."""
    return _land_delivery(spark, data_dir).outcomes


CSV_INGEST_SQL = _parsed_lines_sql()


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each input file's column types, with counts of missing, integer, decimal and text values."""
    return infer_column_types(DataFolder(spark, data_dir).csv_lines)


CSV_SCHEMA_INFERENCE_SQL = f"""
SELECT file_name, column_name, count(*) FILTER (cell IS NULL) AS missing_cells,
       count(*) FILTER (regexp_full_match(cell, '{_NUMBER_PATTERNS[INT]}')) AS whole_cells,
       count(*) FILTER (regexp_full_match(cell, '{_NUMBER_PATTERNS[DOUBLE]}')) - whole_cells AS decimal_cells,
       count(cell) - whole_cells - decimal_cells AS text_cells,
       CASE WHEN text_cells > 0 OR count(cell) = 0 THEN 'string'
            WHEN decimal_cells > 0 THEN 'double' ELSE 'integer' END AS inferred_type
FROM (SELECT file_name, unnest({LEDGER_SCHEMA.names}) AS column_name, unnest(cells) AS cell
      FROM {_CELLS_SQL} WHERE len(cells) = {len(LEDGER_SCHEMA)})
GROUP BY file_name, column_name
"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in the batch's well-formed records."""
    return profile_columns(
        _land_delivery(spark, data_dir).records.drop("line_id")
    ).select("column_name", "missing_count")


NULL_COUNTS_SQL = f"""
UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (line_id, status))) FROM ({CSV_INGEST_SQL}) WHERE status = 'ok')
ON {sql.LEDGER_COLUMNS} INTO NAME column_name VALUE missing_count
"""


def merge_csv_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned ledger, insert the batch's new payments and return the merged table."""
    data = DataFolder(spark, data_dir)
    table = FolderTable(
        spark, scratch_path(spark, "ledger"), upkeep.MERGED_LEDGER_SCHEMA
    )
    upkeep.store_cleaned_ledger(data.ledger, "row_id", table)
    upkeep.merge_ledger_batch(_land_delivery(spark, data_dir), table)
    return table.read()


MERGE_CSV_DELIVERY_SQL = f"""
SELECT * FROM (
    SELECT 'ledger' AS origin, row_id AS source_id, {sql.LEDGER_COLUMNS} FROM raw_transactions
    UNION ALL SELECT 'delivery', line_id, {sql.LEDGER_COLUMNS} FROM ({CSV_INGEST_SQL}))
WHERE {sql.IS_COMPLETE} QUALIFY row_number() OVER (PARTITION BY {sql.PAYMENT_KEY} ORDER BY origin DESC, source_id) = 1
"""


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the batch as a cleaned, deduplicated 60/40 training set and return its rows with source line IDs."""
    return prepare_from_landing(
        _land_delivery(spark, data_dir), scratch_path(spark, "training-set")
    ).rows


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training set as CSV with a header, then read it back the same way as the training job."""
    path = scratch_path(spark, "training-set")
    write_csv(DataFolder(spark, data_dir).training.drop("row_id"), path, "training-set")
    return read_csv(spark, path, TRAINING_SET_SCHEMA, missing=[""], multiline=True)


CSV_SINK_SQL = """
SELECT * EXCLUDE (row_id)
         REPLACE (nullif(type, '') AS type, nullif(nameOrig, '') AS nameOrig, nullif(nameDest, '') AS nameDest)
FROM training_transactions
"""


def csv_to_report_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run prepare, train, publish, score and report on the batch. Return the scored table with source line IDs."""
    scored_df = run_all(
        spark, DataFolder(spark, data_dir).csv_lines, scratch_path(spark, "end-to-end")
    ).scored
    return scored_df.select(
        "line_id",
        "transaction_id",
        "step",
        "type",
        "amount",
        "isFraud",
        "prediction",
        "fraud_probability",
    )
