"""Builders for small test inputs. All accounts, payments, payloads and weights are synthetic."""

import json
import math
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from txnrisk.model.logistic import LogisticModel
from txnrisk.schemas import LABEL_COLUMN, LEDGER_SCHEMA, RULE_FLAG_COLUMN
from txnrisk.sources.data_folder import TABLE_SCHEMAS

NAN, INF = math.nan, math.inf

START_TIME = datetime(2025, 3, 8, tzinfo=timezone.utc)
NOON_EPOCH_SECONDS = int(START_TIME.timestamp()) + 12 * 3600
CSV_HEADER = ",".join(LEDGER_SCHEMA.names)

# The log odds are -3, plus 1 per thousand dollars, plus 1 for a transfer or -1 for a payment.
MODEL = LogisticModel(
    ("TRANSFER", "PAYMENT"),
    (0.0, 0.001, *[0.0] * 6, 1.0, -1.0),
    -3.0,
    saved_at=START_TIME,
)


def sigmoid(margin: float) -> float:
    return 1 / (1 + math.exp(-margin))


def payment(**overrides) -> dict:
    """Build a default non-fraudulent payment with the given field overrides."""
    defaults = [1, "PAYMENT", 100.0, "C1", 500.0, 400.0, "C2", 0.0, 100.0, 0, 0]
    return dict(zip(LEDGER_SCHEMA.names, defaults)) | overrides


def make_event(**overrides) -> dict:
    """Build a default event with the given field overrides."""
    fields = {
        name: value
        for name, value in payment().items()
        if name not in (LABEL_COLUMN, RULE_FLAG_COLUMN)
    }
    return fields | {"timestamp": NOON_EPOCH_SECONDS, "transaction_id": "a"} | overrides


def make_message(
    message_id: int,
    payload: Mapping | str | bytes | None,
    partition: int = 0,
    seconds: float = 0,
) -> dict:
    """Build a message with a broker timestamp `seconds` after `START_TIME`."""
    text = json.dumps(payload) if isinstance(payload, Mapping) else payload
    return {
        "message_id": message_id,
        "topic_partition": partition,
        "broker_time": START_TIME + timedelta(seconds=seconds),
        "value": text.encode() if isinstance(text, str) else text,
    }


def make_scored_row(**overrides) -> dict:
    """Build a default row of the scored table with the given field overrides."""
    defaults = {
        "transaction_id": "a",
        "timestamp": NOON_EPOCH_SECONDS,
        "step": 1,
        "type": "PAYMENT",
        "amount": 100.0,
    }
    return defaults | {"prediction": 0.0, "fraud_probability": 0.1} | overrides


def csv_line(record: Mapping) -> str:
    """Format a payment as a CSV line with minimal quoting."""
    cells = (
        "" if record[name] is None else str(record[name])
        for name in LEDGER_SCHEMA.names
    )
    return ",".join(
        '"' + cell.replace('"', '""') + '"' if {",", '"'} & set(cell) else cell
        for cell in cells
    )


def generate_training_payments(
    count: int, fraud_rate: float, seed: int = 0
) -> list[dict]:
    """Generate payments with sequential row IDs. Fraud tends to be a large transfer or cash-out that empties the account."""
    rng = random.Random(seed)
    payments = []
    for row_id in range(count):
        is_fraud = rng.random() < fraud_rate
        has_fraud_pattern = is_fraud == (rng.random() < 0.9)
        amount = round(rng.lognormvariate(8 if has_fraud_pattern else 7, 0.8), 2)
        orig_balance = (
            amount if has_fraud_pattern else round(amount + rng.lognormvariate(7, 1), 2)
        )
        dest_balance = round(rng.choice([0, 1]) * rng.lognormvariate(7, 1), 2)
        overrides = {
            "step": rng.randint(1, 600),
            "type": rng.choice(
                ["TRANSFER", "CASH_OUT"]
                if has_fraud_pattern
                else ["PAYMENT", "PAYMENT", "CASH_OUT", "DEBIT"]
            ),
            "nameOrig": f"C{rng.randrange(count // 4 + 1)}",
            "nameDest": f"C{rng.choice([0, 1, 1]) * rng.randrange(count // 4 + 1)}",
            "oldbalanceOrg": orig_balance,
            "newbalanceOrig": (
                round(orig_balance - amount, 2) if rng.random() < 0.8 else 0.0
            ),
            "oldbalanceDest": dest_balance,
            "newbalanceDest": (
                round(dest_balance + amount, 2) if rng.random() < 0.7 else dest_balance
            ),
        }
        payments.append(
            payment(row_id=row_id, amount=amount, isFraud=int(is_fraud), **overrides)
        )
    return payments


def create_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from rows, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_ledger_df(spark: SparkSession, payments: Iterable[Mapping]) -> DataFrame:
    """Create a ledger DataFrame, defaulting each payment's `row_id` to its index."""
    return create_df(
        spark,
        [{"row_id": i, **row} for i, row in enumerate(payments)],
        TABLE_SCHEMAS["raw_transactions"],
    )


def append_parquet_file(
    directory: Path, rows: Iterable[Mapping], schema: StructType
) -> None:
    """Add one Parquet file to a directory atomically, since a stream may be watching it."""
    directory.mkdir(exist_ok=True)
    temp_path = directory / ".unfinished"
    pq.write_table(create_arrow_table(rows, schema), temp_path)
    temp_path.rename(
        directory / f"delivery-{len(list(directory.iterdir())):04}.parquet"
    )
