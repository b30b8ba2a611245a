"""Encode and decode topic messages. Each holds one payment as a UTF-8 JSON object in the `value` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    current_timestamp,
    explode_outer,
    expr,
    from_json,
    inline,
    lit,
    replace,
    size,
    struct,
    to_json,
    transform,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructField, StructType

from txnrisk.functions.identifiers import deterministic_uuid
from txnrisk.schemas import (
    DOUBLE,
    EVENT_SCHEMA,
    LABEL_COLUMN,
    PUBLISHED_EVENT_SCHEMA,
    RULE_FLAG_COLUMN,
    STRING,
)

# Marker prepended to the content of every JSON string, to distinguish "2.5" from 2.5 when both are parsed as strings.
_MARK = " "

# Non-finite numbers as they appear after parsing: with the marker if they were quoted, and in quotes if they were not.
_NON_FINITE_TOKENS = [
    token
    for name in ("NaN", "Infinity", "-Infinity")
    for token in (_MARK + name, f'"{name}"')
]

# Raise the parser limits so a deeply nested or long value under an unknown key does not invalidate the whole event.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "_rejected",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}

# Spark parses these unquoted tokens as numbers. The escaped forms are equivalent inside a string and invalid outside.
_NON_JSON_TOKEN_ESCAPES = {"INF": r"I\u004eF", "+Inf": r"+I\u006ef"}


def strip_labels(
    ledger: DataFrame, labels: Sequence[str] = (LABEL_COLUMN, RULE_FLAG_COLUMN)
) -> DataFrame:
    """Drop the label columns. Raise if any is missing, since it could be present under another name."""
    missing_labels = [label for label in labels if label not in ledger.columns]
    if missing_labels:
        raise ValueError(f"the input lacks the label columns {missing_labels}")
    return ledger.drop(*labels)


def stamp_timestamp(df: DataFrame, time_column: str | None = None) -> DataFrame:
    """Add `timestamp` in whole epoch seconds from `time_column`, defaulting to the query time."""
    return df.withColumn("timestamp", unix_seconds(time_column or current_timestamp()))


def add_transaction_id(
    df: DataFrame, key_columns: Sequence[str] = (), namespace: str = ""
) -> DataFrame:
    """Add a `transaction_id` UUID derived from `namespace` and `key_columns`, or a random one if no key is given.

    The key must be unique. With a key, retried tasks produce the same IDs, so consumers can deduplicate.
    """
    return df.withColumn(
        "transaction_id",
        deterministic_uuid(key_columns, namespace) if key_columns else expr("uuid()"),
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each row to a JSON message `value`. Null fields are omitted; NaN and infinities are quoted."""
    return events.select(to_json(struct("*")).cast("binary").alias("value"))


def decode_events(
    messages: DataFrame,
    field_names: Sequence[str] = tuple(EVENT_SCHEMA.names),
    schema: StructType = PUBLISHED_EVENT_SCHEMA,
) -> DataFrame:
    """Add the requested event fields, typed according to `schema`, and `is_object`. Malformed payloads never raise.

    A field that is missing or has the wrong numeric type is null, without affecting the others. Duplicate keys
    resolve to the last value. If the payload is not exactly one JSON object, all fields are null.
    """
    fields = [schema[name] for name in field_names]
    typed = from_json(
        _payload_text(),
        StructType([*fields, StructField("_rejected", STRING)]),
        _STRICT_JSON_OPTIONS,
    )
    fast_path = expr(
        f"array(struct(true AS is_object, {', '.join(f'_typed.{name} AS {name}' for name in field_names)}))"
    )
    event = when(_is_typed_parse_reliable(fields), fast_path).otherwise(
        _parse_from_literals(fields)
    )
    # The generator ensures each message is parsed once. Otherwise Spark would copy the parse into every downstream filter.
    return messages.withColumn("_typed", typed).select(*messages.columns, inline(event))


def _is_typed_parse_reliable(fields: Sequence[StructField]) -> Column:
    """Check whether `_typed` accurately represents the payload. The few that fail are reparsed from their literals.

    Spark's parser ignores content after the first object, falls back to an earlier value when a duplicate key
    has the wrong type, and accepts "+INF" as a number.
    """
    conditions = [
        "startswith(string(value), '{') AND NOT contains(string(substring(value, 1, length(value) - 1)), '}')",
        "_typed IS NOT NULL AND _typed._rejected IS NULL",
        *[
            f"NOT abs(_typed.{field.name}) <=> double('inf')"
            for field in fields
            if field.dataType == DOUBLE
        ],
    ]
    return expr(" AND ".join(conditions))


def _parse_from_literals(fields: Sequence[StructField]) -> Column:
    """Return an array of one struct with `is_object` and the fields, casting numbers from their literal text."""

    def parse_field(literals: Column, field: StructField) -> Column:
        if field.dataType == STRING:
            return when(literals.isNotNull(), col(f"_typed.{field.name}"))
        text = literals[_MARK + field.name]
        number = when(text.isin(_NON_FINITE_TOKENS), btrim(text, lit('"'))).when(
            ~text.startswith(_MARK), text
        )
        return number.try_cast(field.dataType)

    def build_event(literals: Column) -> Column:
        return struct(
            literals.isNotNull().alias("is_object"),
            *[parse_field(literals, f).alias(f.name) for f in fields],
        )

    fields_ddl = ", ".join(f"`{_MARK}{field.name}` string" for field in fields)
    return transform(_parse_with_marked_strings(f"struct<{fields_ddl}>"), build_event)


def explode_fields(messages: DataFrame) -> DataFrame:
    """Return one row per top-level key of each JSON object, with the message columns, `field` and `json_type`."""
    objects = messages.withColumn(
        "_written", explode_outer(_parse_with_marked_strings("map<string, string>"))
    )
    entries = objects.selectExpr(
        "*", "size(array_distinct(map_keys(_written))) < size(_written) AS _repeats"
    )
    entries = entries.selectExpr("*", "posexplode(_written) AS (_index, _key, _text)")
    is_overridden = "_repeats AND array_contains(slice(map_keys(_written), _index + 2, size(_written)), _key)"
    json_type = f"""
        CASE WHEN _text IS NULL THEN 'null'
             WHEN startswith(_text, '{_MARK}') THEN 'string'
             WHEN startswith(_text, '[') THEN 'array'
             WHEN startswith(_text, '{{') THEN 'object'
             WHEN _text IN ('true', 'false') THEN 'boolean'
             WHEN _text RLIKE '^-?[0-9]+$' THEN 'integer'
             ELSE 'decimal' END"""
    return entries.filter(f"NOT ({is_overridden})").selectExpr(
        *messages.columns, "substring(_key, 2) AS field", f"{json_type} AS json_type"
    )


def _payload_text() -> Column:
    return expr("try_validate_utf8(string(value))")


def _parse_with_marked_strings(data_type: str) -> Column:
    """Parse the payload into a single-element array, with `_MARK` prepended to every string.

    The element is null unless the payload is exactly one JSON object. This is enforced by wrapping it in an
    envelope that only parses to the end if the payload is well-formed.
    """
    # Insert the marker after every quote not preceded by a backslash. After a closing quote it is just whitespace.
    marked = replace(_payload_text(), lit('"'), lit('"' + _MARK))
    marked = replace(marked, lit('\\"' + _MARK), lit('\\"'))
    for token, escaped in _NON_JSON_TOKEN_ESCAPES.items():
        marked = replace(marked, lit(token), lit(escaped))
    envelope = concat(lit('{"_values":['), marked, lit('],"_closed":true}'))
    parsed = from_json(
        envelope, f"_values array<{data_type}>, _closed boolean", _STRICT_JSON_OPTIONS
    )
    return transform(
        array(parsed),
        lambda e: when(e["_closed"] & (size(e["_values"]) == 1), e["_values"][0]),
    )
