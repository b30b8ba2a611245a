"""The standard layout of a data folder: one Parquet file or folder per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txnrisk import schemas
from txnrisk.schemas import BIGINT, schema_of, types_of

TABLE_SCHEMAS = {
    "raw_transactions": schema_of(row_id=BIGINT, **types_of(schemas.LEDGER_SCHEMA)),
    "raw_csv_lines": schemas.CSV_LINE_SCHEMA,
    "training_transactions": schema_of(
        row_id=BIGINT, **types_of(schemas.TRAINING_SET_SCHEMA)
    ),
    "topic_messages": schemas.MESSAGE_SCHEMA,
    "scored_transactions": schemas.SCORED_SCHEMA,
    "saved_models": schemas.SAVED_MODEL_SCHEMA,
}


@dataclass(frozen=True)
class DataFolder:
    """Reader for the tables in `TABLE_SCHEMAS`, each stored at `<root>/<table>.parquet`."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        """Return the table's storage path."""
        return f"{self.root}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read the table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    @property
    def ledger(self) -> DataFrame:
        """The labelled ledger, typed but not cleaned. `row_id` is unique and increases in file order."""
        return self.read("raw_transactions")

    @property
    def csv_lines(self) -> DataFrame:
        """The numbered raw CSV lines of an additional ledger delivery."""
        return self.read("raw_csv_lines")

    @property
    def training(self) -> DataFrame:
        """A cleaned and class-balanced training set with a unique `row_id`."""
        return self.read("training_transactions")

    @property
    def messages(self) -> DataFrame:
        """The raw messages from the event topic."""
        return self.read("topic_messages")

    @property
    def scored(self) -> DataFrame:
        """The append-only scored table."""
        return self.read("scored_transactions")

    @property
    def scored_path(self) -> str:
        """Path to the scored table, for use as a folder table."""
        return self.path("scored_transactions")

    @property
    def topic_path(self) -> str:
        """Path to the folder-backed event topic."""
        return self.path("topic_messages")

    @property
    def model_path(self) -> str:
        """Path to the table of saved model versions."""
        return self.path("saved_models")
