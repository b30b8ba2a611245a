"""Schema definitions and column names shared by all jobs."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def schema_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def types_of(schema: StructType, *exclude: str) -> dict[str, DataType]:
    """Map column names to data types for use with `schema_of`, omitting the columns in `exclude`."""
    return {field.name: field.dataType for field in schema if field.name not in exclude}


LABEL_COLUMN = "isFraud"
RULE_FLAG_COLUMN = "isFlaggedFraud"

# Natural key: records that match on these columns describe the same payment.
PAYMENT_KEY = ("step", "type", "amount", "oldbalanceOrg", "newbalanceOrig")

# The model's numeric input columns, and its numeric features in coefficient order.
MODEL_INPUTS = (
    "step",
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
)
FEATURES = (*MODEL_INPUTS, "errorBalanceOrig", "errorBalanceDest")

LEDGER_SCHEMA = schema_of(
    step=INT,
    type=STRING,
    amount=DOUBLE,
    nameOrig=STRING,
    oldbalanceOrg=DOUBLE,
    newbalanceOrig=DOUBLE,
    nameDest=STRING,
    oldbalanceDest=DOUBLE,
    newbalanceDest=DOUBLE,
    isFraud=INT,
    isFlaggedFraud=INT,
)
TRAINING_SET_SCHEMA = schema_of(**types_of(LEDGER_SCHEMA, LABEL_COLUMN), isFraud=INT)
CSV_LINE_SCHEMA = schema_of(line_id=BIGINT, file_name=STRING, line=STRING)

# The published event schema, and the subset needed for scoring.
PUBLISHED_EVENT_SCHEMA = schema_of(
    **types_of(LEDGER_SCHEMA, LABEL_COLUMN, RULE_FLAG_COLUMN),
    timestamp=BIGINT,
    transaction_id=STRING
)
EVENT_SCHEMA = schema_of(**types_of(PUBLISHED_EVENT_SCHEMA, "nameOrig", "nameDest"))
MESSAGE_SCHEMA = schema_of(
    message_id=BIGINT, topic_partition=INT, broker_time=TIMESTAMP, value=BinaryType()
)

SCORED_SCHEMA = schema_of(
    transaction_id=STRING,
    timestamp=BIGINT,
    step=INT,
    type=STRING,
    amount=DOUBLE,
    prediction=DOUBLE,
    fraud_probability=DOUBLE,
)

# The scored schema plus lineage columns for each row's source message and model version.
TRACED_SCORED_SCHEMA = schema_of(
    message_id=BIGINT, **types_of(SCORED_SCHEMA), model_id=BIGINT
)

SAVED_MODEL_SCHEMA = schema_of(
    model_id=BIGINT,
    saved_at=TIMESTAMP,
    type_labels=ArrayType(STRING),
    coefficients=ArrayType(DOUBLE),
    intercept=DOUBLE,
)
