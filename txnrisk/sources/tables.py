"""Open tables by path or JDBC URL."""

import logging

from pyspark.sql import DataFrame, SparkSession

from txnrisk.runtime import scratch_path
from txnrisk.schemas import SCORED_SCHEMA
from txnrisk.sources import files
from txnrisk.sources.csv_files import read_csv, read_header_schema
from txnrisk.sources.csv_lines import land_files
from txnrisk.sources.database import DEFAULT_TABLE, DatabaseTable, get_jdbc_properties
from txnrisk.sources.folder_table import FolderTable

log = logging.getLogger(__name__)

FILE_FORMATS = ("csv", "parquet")
LINE_NUMBER = "_line_id"

Table = DatabaseTable | FolderTable


def open_scored_table(
    spark: SparkSession, location: str | Table, table_name: str = DEFAULT_TABLE
) -> Table:
    """Open the scored table: database table `table_name` for a `jdbc:` URL, or a folder table for any other path."""
    if not isinstance(location, str):
        return location
    if location.startswith("jdbc:"):
        return DatabaseTable(spark, location, table_name, get_jdbc_properties(spark))
    return FolderTable(spark, location, SCORED_SCHEMA)


def open_input_table(
    spark: SparkSession, location: str | Table, output_path: str
) -> Table:
    """Open a scored table for a job that overwrites `output_path`. A folder table must exist and not overlap that path."""
    table = open_scored_table(spark, location)
    if isinstance(table, FolderTable):
        files.require_disjoint_paths(spark, table.path, output_path)
        if not table.exists():
            raise FileNotFoundError(f"there is no scored table at {table.path}")
    return table


def read_scored_table(
    spark: SparkSession, location: str | Table, output_path: str
) -> DataFrame:
    """Read the `SCORED_SCHEMA` columns of the table returned by `open_input_table`."""
    return (
        open_input_table(spark, location, output_path)
        .read()
        .select(SCORED_SCHEMA.names)
    )


def read_raw_payments(
    spark: SparkSession, path: str, file_format: str, landing_path: str | None = None
) -> DataFrame:
    """Read payments like `read_payments`, but from uncleaned input. CSV records include a `LINE_NUMBER` column.

    Malformed lines are quarantined at `landing_path`, which defaults to scratch space deleted on application exit.
    """
    if file_format != "csv":
        return read_payments(spark, path, file_format)
    landing_path = landing_path or scratch_path(spark, "landing")
    files.require_disjoint_paths(spark, path, landing_path)
    landing = land_files(spark, path, landing_path)
    if malformed_count := landing.quarantine.count():
        log.warning(
            "%d malformed lines are quarantined at %s", malformed_count, landing_path
        )
    return landing.records_numbered(LINE_NUMBER)


def read_payments(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read payments from CSV files with headers or a Parquet table. Any column order and extra columns are allowed."""
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"the format must be one of {FILE_FORMATS}, not {file_format!r}"
        )
    return (
        read_csv(spark, path, read_header_schema(spark, path))
        if file_format == "csv"
        else spark.read.parquet(path)
    )
