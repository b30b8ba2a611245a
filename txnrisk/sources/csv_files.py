"""Read and write well-formed CSV files with headers. Use `csv_lines` for input that may contain malformed lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, find_in_set, lit, when
from pyspark.sql.types import StructField, StructType

from txnrisk.functions.numbers import is_floating, quoted
from txnrisk.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    LEDGER_SCHEMA,
    STRING,
    schema_of,
    types_of,
)
from txnrisk.sources import files

# Fields may be double-quoted, with embedded quotes escaped by doubling. Whitespace is preserved.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Tokens that represent a missing value in input files.
MISSING_TOKENS = ("", "NA", "N/A", "null", "NULL", "NaN", "nan")

# Accepted numeric formats. Spark's casts are more permissive: they accept `inf` and `1.5f`.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"^ *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"

# Validation pattern for each numeric type. Infinities are accepted only in the format that `write_csv` emits.
_NUMBER_PATTERNS = {
    INT: INTEGER_PATTERN,
    BIGINT: INTEGER_PATTERN,
    DOUBLE: rf"{DECIMAL_PATTERN}|^-?Infinity\z",
}


def unless_missing(name: str, missing: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace missing-value tokens in a string column with null. Tokens must not contain commas."""
    column = col(quoted(name))
    return when(find_in_set(column, lit(",".join(missing))) == 0, column).alias(name)


def write_csv(df: DataFrame, path: str, output_kind: str) -> None:
    """Write CSV with headers, overwriting output of the same kind. Null, NaN and empty strings become empty fields."""
    select_exprs = [
        (
            f"nanvl({quoted(field.name)}, NULL) AS {quoted(field.name)}"
            if is_floating(field)
            else quoted(field.name)
        )
        for field in df.schema
    ]
    with files.replacing(df.sparkSession, path, output_kind):
        df.selectExpr(*select_exprs).write.options(**CSV_OPTIONS).csv(
            path, mode="overwrite", header=True, emptyValue=""
        )


def read_header_schema(spark: SparkSession, path: str) -> StructType:
    """Read the CSV header at `path` and convert it to a schema with `build_ledger_schema`."""
    return build_ledger_schema(
        spark.read.options(**CSV_OPTIONS).csv(path, header=True).columns, path
    )


def build_ledger_schema(names: Sequence[str], source: str) -> StructType:
    """Build a schema from column names in header order. Ledger columns keep their types; extra columns are strings."""
    names = [name or f"_c{index}" for index, name in enumerate(names)]
    if missing_columns := [name for name in LEDGER_SCHEMA.names if name not in names]:
        raise ValueError(f"the header of {source} lacks the columns {missing_columns}")
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(f"the header of {source} names a column twice")
    return schema_of(**dict.fromkeys(names, STRING) | types_of(LEDGER_SCHEMA))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    missing: Sequence[str] = MISSING_TOKENS,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with headers, failing if a header or line does not match `schema`.

    Values in `missing` become null. Without a schema, an extra scan infers the narrowest type (bigint, double
    or string) that fits each column's non-null values. `multiline` allows line breaks in quoted fields, at
    the cost of reading each file in a single task.
    """
    reader = spark.read.options(
        **CSV_OPTIONS, header=True, enforceSchema=False, mode="FAILFAST"
    )
    if multiline:
        reader = reader.options(multiLine=True, lineSep="\n")
    if schema is not None:
        reader = reader.schema(
            ", ".join(f"{quoted(name)} string" for name in schema.names)
        )
    raw_df = reader.csv(path)
    string_df = raw_df.select(
        *[unless_missing(name, missing) for name in raw_df.columns]
    )
    if schema is None:
        return string_df.select(
            *[
                col(quoted(field.name)).cast(field.dataType)
                for field in _infer_narrowest_schema(string_df)
            ]
        )
    return string_df.selectExpr(*map(_strict_cast, schema))


def _strict_cast(field: StructField) -> str:
    column = quoted(field.name)
    sql_type = field.dataType.simpleString()
    error_expr = f"raise_error(concat('cannot read ', {column}, ' as {sql_type}'))"
    pattern = _NUMBER_PATTERNS.get(field.dataType)
    validated = (
        f"if({column} RLIKE r'{pattern}', {column}, NULL)" if pattern else column
    )
    return f"CASE WHEN {column} IS NOT NULL THEN coalesce(try_cast({validated} AS {sql_type}), {error_expr}) END AS {column}"


def _infer_narrowest_schema(df: DataFrame) -> StructType:
    type_by_rank = {0: BIGINT, 1: DOUBLE}
    # Check the regex first, because a failed cast throws an expensive exception internally.
    rank_exprs = [
        f"""max(CASE WHEN {column} RLIKE r'{INTEGER_PATTERN}' AND try_cast({column} AS bigint) IS NOT NULL THEN 0
                     WHEN {column} RLIKE r'{DECIMAL_PATTERN}|^[+-]?(?i)inf(inity)?\\z' THEN 1
                     WHEN {column} IS NOT NULL THEN 2 END)"""
        for column in map(quoted, df.columns)
    ]
    column_ranks = zip(df.columns, df.selectExpr(*rank_exprs).first())
    return schema_of(
        **{name: type_by_rank.get(rank, STRING) for name, rank in column_ranks}
    )
