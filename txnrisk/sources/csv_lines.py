"""Ingest CSV files as numbered lines, so every record is traceable and every malformed line has a rejection reason."""

import csv
import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_csv,
    inline,
    left,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    replace,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StructType

from txnrisk.functions.figures import row_count
from txnrisk.operators.skew import lookup_join
from txnrisk.runtime import materialize, write_and_read
from txnrisk.schemas import LEDGER_SCHEMA, STRING, schema_of, types_of
from txnrisk.sources.csv_files import (
    DECIMAL_PATTERN,
    CSV_OPTIONS,
    INTEGER_PATTERN,
    build_ledger_schema,
    unless_missing,
)

log = logging.getLogger(__name__)

# A numeric field is valid if Spark can cast it and none of its characters match this pattern.
_NON_NUMERIC_CHAR_PATTERN = "[^-+.0-9eE ]"

# Spark's CSV parser fails the whole job on a line with more fields than this.
_PARSER_MAX_COLUMNS = 20_480
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'

# A first line longer than this indicates missing line terminators rather than a real header.
_MAX_HEADER_LENGTH = 65_536


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as raw lines with `line_id`, `file_name`, `line` and the source file's `header`."""
    return assign_line_ids(with_file_metadata(spark.read.text(path)))


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each `line` of a batch or streaming text source with its file path, split offset and file name."""
    return text_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "_metadata.file_name",
        "value AS line",
    )


def assign_line_ids(raw_lines: DataFrame) -> DataFrame:
    """Add `line_id` and `header` to the lines of complete files from `with_file_metadata`, such as a micro-batch.

    IDs start at 1 and are ordered by file path, then by position in the file, regardless of input splits.
    """
    # Scan IDs are consecutive within a file split but not stable across scans, so materialize them.
    lines = materialize(
        raw_lines.withColumn("scan_id", monotonically_increasing_id()), "lines"
    )

    split_key = ["file_path", "file_block_start"]
    splits = lines.groupBy(*split_key).agg(
        row_count("lines"), F.min("scan_id").alias("first_scan_id")
    )
    first_line = min_by(left("line", lit(_MAX_HEADER_LENGTH)), "scan_id").alias(
        "header"
    )
    headers = lines.filter("file_block_start = 0").groupBy("file_path").agg(first_line)
    line_offset = F.sum("lines").over(Window.orderBy(*split_key)) - col("lines")
    splits = materialize(
        splits.withColumn("lines_before", line_offset).join(headers, "file_path"),
        "splits",
    )

    joined = lookup_join(lines, splits, split_key, "scan_id")
    return joined.selectExpr(
        "lines_before + scan_id - first_scan_id + 1 AS line_id",
        "file_name",
        "line",
        "header",
    )


def _guard_column_limit(line: Column, num_fields: int) -> Column:
    """Replace a line that could exceed the parser's column limit with a short placeholder that has too many fields."""
    within_limit = (
        octet_length(line) - octet_length(replace(line, lit(","))) < _PARSER_MAX_COLUMNS
    )
    well_formed = line.rlike(
        rf"^{_CELL_PATTERN}(?:,{_CELL_PATTERN}){{{num_fields - 1}}}\z"
    )
    return when(
        (octet_length(line) < _PARSER_MAX_COLUMNS) | within_limit | well_formed, line
    ).otherwise("," * num_fields)


def _split_cells(lines: DataFrame, schema: StructType) -> DataFrame:
    """Drop blank and header lines, then add the fields as string columns (null if missing) and a `_miscounted` flag."""
    string_schema = ", ".join(f"{name} string" for name in [*schema.names, "_rejected"])
    options = {
        **CSV_OPTIONS,
        "columnNameOfCorruptRecord": "_rejected",
        "maxColumns": str(_PARSER_MAX_COLUMNS),
    }
    parsed_fields = from_csv(
        _guard_column_limit(col("line"), len(schema)), string_schema, options
    )
    header_pattern = ",".join(f'(?:{name}|"{name}")' for name in schema.names)
    records = lines.filter(
        (trim("line") != "") & ~col("line").rlike(rf"^{header_pattern}\z")
    )
    # Wrap from_csv in a generator so it runs once per line. Otherwise the optimizer copies it into every downstream filter.
    return records.select("*", inline(array(parsed_fields))).select(
        *lines.columns,
        expr("_rejected IS NOT NULL AS _miscounted"),
        *map(unless_missing, schema.names),
    )


def parse_lines(lines: DataFrame, schema: StructType = LEDGER_SCHEMA) -> DataFrame:
    """Add `status` and the typed columns of `schema` to each line, dropping blank and header lines.

    The status is 'bad_cell_count', 'bad_number' or 'ok'. All parsed values are null unless it is 'ok'.
    """
    numeric_types = {
        field.name: field.dataType.simpleString()
        for field in schema
        if field.dataType != STRING
    }
    error_checks = [
        (
            f"concat_ws('', {', '.join(numeric_types)}) RLIKE '{_NON_NUMERIC_CHAR_PATTERN}'"
            if numeric_types
            else "false"
        )
    ]
    error_checks += [
        f"{name} IS NOT NULL AND _{name} IS NULL" for name in numeric_types
    ]
    status = f"CASE WHEN _miscounted THEN 'bad_cell_count' WHEN {' OR '.join(error_checks)} THEN 'bad_number' ELSE 'ok' END"
    value_exprs = [
        f"if(status = 'ok', {f'_{name}' if name in numeric_types else name}, NULL) AS {name}"
        for name in schema.names
    ]
    return (
        _split_cells(lines, schema)
        .selectExpr(
            "*",
            *[
                f"try_cast({name} AS {sql_type}) AS _{name}"
                for name, sql_type in numeric_types.items()
            ],
        )
        .selectExpr("*", f"{status} AS status")
        .selectExpr(*lines.columns, "status", *value_exprs)
    )


@dataclass(frozen=True)
class LandedDelivery:
    """A parsed CSV delivery in a landing table. Columns outside the ledger schema are nested in the `further` struct."""

    stored: DataFrame
    schema: StructType

    @property
    def columns(self) -> list[Column]:
        """Expressions that select the columns of `schema` from the landing table."""
        return [
            col(n) if n in LEDGER_SCHEMA.names else col("further")[n].alias(n)
            for n in self.schema.names
        ]

    @property
    def records(self) -> DataFrame:
        """The valid records: `line_id` and the typed columns."""
        return self.records_numbered("line_id")

    def records_numbered(self, id_column: str) -> DataFrame:
        """Return the valid records with `line_id` renamed to `id_column`."""
        if id_column in map(str.lower, self.schema.names):
            raise ValueError(f"the column name {id_column} is needed for tracing lines")
        return self.stored.filter("kind = 'records'").select(
            col("line_id").alias(id_column), *self.columns
        )

    @property
    def quarantine(self) -> DataFrame:
        """The malformed lines: `line_id`, `file_name`, `line` and `reason`."""
        return self.stored.filter("kind = 'quarantine'").selectExpr(
            "line_id", "file_name", "line", "status AS reason"
        )

    @property
    def outcomes(self) -> DataFrame:
        """The parse results for both valid and quarantined lines: `line_id`, `status` and the typed columns."""
        return self.stored.select("line_id", "status", *self.columns)


def land_lines(lines: DataFrame, path: str) -> LandedDelivery:
    """Parse the ledger's lines once into the Parquet tables `kind=records` and `kind=quarantine`, replacing `path`."""
    return _write_landing_table(parse_lines(lines), LEDGER_SCHEMA, path)


def land_files(spark: SparkSession, csv_path: str, path: str) -> LandedDelivery:
    """Ingest the CSV files at `csv_path` using `land_lines_with_headers`. Fails if any header is invalid."""
    return land_lines_with_headers(read_lines(spark, csv_path), path)


def land_lines_with_headers(
    lines: DataFrame, path: str, quarantine_bad_files: bool = False
) -> LandedDelivery:
    """Ingest lines from `assign_line_ids` like `land_lines`, deriving each file's schema from its header.

    Files may reorder the ledger columns and add extra ones, which are null for files that lack them. An invalid
    header raises an error unless `quarantine_bad_files` is set, in which case the file's lines get status 'bad_header'.
    """
    fields, parsed_dfs = {}, []
    for header, file_name in (
        lines.groupBy("header")
        .agg(F.min("file_name").alias("first"))
        .orderBy("first")
        .collect()
    ):
        matching_lines = lines.filter(col("header") == header).drop("header")
        try:
            file_schema = build_ledger_schema(next(csv.reader([header])), file_name)
        except ValueError as exc:
            if not quarantine_bad_files:
                raise
            log.warning("%s, so its lines are quarantined", exc)
            parsed_dfs.append(matching_lines.withColumn("status", lit("bad_header")))
            continue
        fields.update({_safe_column_alias(field.name): field for field in file_schema})
        aliased_schema = schema_of(
            **{
                _safe_column_alias(name): data_type
                for name, data_type in types_of(file_schema).items()
            }
        )
        parsed_dfs.append(
            parse_lines(matching_lines.filter(col("line") != header), aliased_schema)
        )

    if not fields:
        parsed_dfs.append(parse_lines(lines.drop("header").limit(0)))
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), parsed_dfs
    )
    if extra_columns := {
        name: col(name).alias(field.name)
        for name, field in fields.items()
        if name not in LEDGER_SCHEMA.names
    }:
        combined_df = combined_df.withColumn(
            "further", struct(*extra_columns.values())
        ).drop(*extra_columns)
    return _write_landing_table(
        combined_df,
        StructType(list(fields.values())) if fields else LEDGER_SCHEMA,
        path,
    )


def _safe_column_alias(name: str) -> str:
    """Alias a non-ledger column so its name needs no quoting and cannot collide with the parser's internal columns."""
    return (
        name
        if name in LEDGER_SCHEMA.names
        else f"further_{name.lower().encode().hex()}"
    )


def _write_landing_table(
    parsed_df: DataFrame, schema: StructType, path: str
) -> LandedDelivery:
    landing_df = parsed_df.withColumns(
        {
            "kind": expr("if(status = 'ok', 'records', 'quarantine')"),
            "line": expr("if(status = 'ok', NULL, line)"),
        }
    )
    return LandedDelivery(
        write_and_read(landing_df, path, "landing", partition_by="kind"), schema
    )


def infer_column_types(
    lines: DataFrame, schema: StructType = LEDGER_SCHEMA
) -> DataFrame:
    """Count the missing, integer, decimal and text values per file and column, and infer each column's type.

    Only the column names of `schema` are used. Lines with the wrong number of fields are excluded.
    """
    type_exprs = [
        f"""CASE WHEN {name} IS NULL THEN 'missing' WHEN {name} RLIKE r'{INTEGER_PATTERN}' THEN 'whole'
                 WHEN {name} RLIKE r'{DECIMAL_PATTERN}' THEN 'decimal' ELSE 'text' END AS {name}"""
        for name in schema.names
    ]
    # There are few distinct type combinations, so pre-aggregate before unpivoting.
    type_combinations = (
        _split_cells(lines, schema)
        .filter("NOT _miscounted")
        .selectExpr("file_name", *type_exprs)
        .groupBy("file_name", *schema.names)
        .agg(row_count("lines"))
    )
    count_exprs = [
        f"sum(if(kind = '{kind}', lines, 0)) AS {kind}_cells"
        for kind in ("missing", "whole", "decimal", "text")
    ]
    inferred = """CASE WHEN text_cells > 0 OR whole_cells + decimal_cells = 0 THEN 'string'
                       WHEN decimal_cells > 0 THEN 'double' ELSE 'integer' END"""
    return (
        type_combinations.unpivot(
            ["file_name", "lines"], schema.names, "column_name", "kind"
        )
        .groupBy("file_name", "column_name")
        .agg(*map(expr, count_exprs))
        .withColumn("inferred_type", expr(inferred))
    )
