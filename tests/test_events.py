"""Test the event wire format and topic I/O. The corrupted payloads are synthetic."""

import json
import random
import re
import time
from datetime import timedelta

import pytest

from tests.comparison import assert_matches_sql, assert_rows
from tests.rows import (
    INF,
    NAN,
    START_TIME,
    make_event,
    create_df,
    create_ledger_df,
    make_message,
    payment,
)
from txnrisk.jobs.publish import DeliveryError, publish_payments
from txnrisk.plans import topic as queries
from txnrisk.plans.deliveries import CSV_INGEST_SQL
from txnrisk.runtime import session_settings
from txnrisk.schemas import (
    DOUBLE,
    EVENT_SCHEMA,
    INT,
    LEDGER_SCHEMA,
    MESSAGE_SCHEMA,
    PUBLISHED_EVENT_SCHEMA,
    STRING,
)
from txnrisk.sources.data_folder import DataFolder
from txnrisk.sources.events import (
    decode_events,
    explode_fields,
    add_transaction_id,
    strip_labels,
)
from txnrisk.sources.topic import (
    EARLIEST,
    LATEST,
    FolderTopic,
    Start,
    from_kafka_records,
    open_topic,
)

UUID_PATTERN = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


def decode(spark, payloads, fields):
    messages_df = create_df(
        spark,
        [make_message(i, payload) for i, payload in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )
    return decode_events(messages_df, fields).select("message_id", "is_object", *fields)


def test_fields_are_decoded_independently(spark):
    cases = {
        '{"step": 1, "amount": 2, "type": " a\\u00e9"}': (1, 2.0, " aé"),
        '{"step": 1.0, "amount": 2e3, "type": 5}': (None, 2000.0, "5"),
        '{"step": 1e1, "amount": "2.5", "type": true}': (None, None, "true"),
        '{"step": 2147483648, "amount": NaN, "type": null}': (None, NAN, None),
        '{"step": "1", "amount": "-Infinity", "type": [1]}': (None, -INF, "[1]"),
        '{"step": [1], "amount": Infinity, "type": "}"}': (None, INF, "}"),
        '{"step": 3, "amount": "+INF", "Type": "a"}': (3, None, None),
        '{"step": 1, "step": 2, "amount": 1, "amount": "x", "type": "a", "type": null}': (
            2,
            None,
            None,
        ),
        ' {"more": {"step": 9, "type": "b"}, "amount": -0.5}\n': (None, -0.5, None),
        '{"st\\u0065p": 4}': (4, None, None),
        "{}": (None, None, None),
    }
    expected = [(i, True, *values) for i, values in enumerate(cases.values())]
    assert_rows(decode(spark, cases, ["step", "amount", "type"]), expected)


def test_extreme_values_under_unknown_keys_are_ignored(spark):
    extreme_values = [
        "[" * 1100 + "]" * 1100,
        '{"a":' * 1100 + "1" + "}" * 1100,
        "7" * 1200,
        '"+INF or +Infinity"',
    ]
    payloads = [
        f'{{"more": {value}, "step": 1, "type": "INFO"}}' for value in extreme_values
    ]
    assert_rows(
        decode(spark, payloads, ["step", "type"]),
        [(i, True, 1, "INFO") for i in range(len(extreme_values))],
    )


def test_alternative_infinity_literals_are_invalid_json(spark):
    payloads = [
        f'{{"step": 1, "amount": {literal}}}'
        for literal in ("+INF", "-INF", "+Infinity")
    ]
    assert_rows(
        decode(spark, payloads, ["step", "amount"]),
        [(i, False, None, None) for i in range(3)],
    )


def test_payloads_other_than_single_json_object_decode_to_nulls(spark):
    valid_json = '{"step": 1, "type": "a"}'
    payloads = [
        None,
        "",
        " ",
        "null",
        "7",
        '"a"',
        "null}",
        valid_json[:-1],
        valid_json + "x",
        valid_json + "}",
        valid_json * 2,
    ]
    payloads += [
        f"[{valid_json}]",
        f"{valid_json},{valid_json}",
        valid_json.replace('"', "'"),
        valid_json.encode().replace(b"a", b"\xff"),
    ]
    assert_rows(
        decode(spark, payloads, ["step", "type"]),
        [(i, False, None, None) for i in range(len(payloads))],
    )


def decode_in_python(payload: str) -> tuple:
    try:
        fields = json.loads(payload)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return False, *[None] * len(EVENT_SCHEMA)

    def coerce_value(value, dtype):
        if dtype == STRING:
            return (
                value if value is None or isinstance(value, str) else json.dumps(value)
            )
        if dtype == DOUBLE:
            return (
                float(value)
                if type(value) in (int, float)
                or value in ("NaN", "Infinity", "-Infinity")
                else None
            )
        bound = 2**31 if dtype == INT else 2**63
        return value if type(value) is int and -bound <= value < bound else None

    return True, *[
        coerce_value(fields.get(field.name), field.dataType) for field in EVENT_SCHEMA
    ]


def test_decoding_fuzzed_payloads_matches_python_reference(spark):
    rng = random.Random(0)
    valid_json = json.dumps(make_event())
    payloads = []
    for _ in range(5000):
        pos = rng.randrange(len(valid_json))
        replacement = rng.choice(
            [
                '"',
                "\\",
                "{",
                "}",
                "]",
                ",",
                ":",
                " ",
                "-",
                ".",
                "e",
                "0",
                "9" * 12,
                '"step": ',
                "",
            ]
        )
        payloads.append(
            valid_json[:pos]
            + replacement
            + valid_json[pos + rng.choice([0, 0, 1, 2, 9]) :]
        )
    expected = [(i, *decode_in_python(payload)) for i, payload in enumerate(payloads)]
    assert_rows(decode(spark, payloads, EVENT_SCHEMA.names), expected)


def test_explode_fields_reports_type_of_last_value_per_key(spark):
    payload = '{"a": 1, "a": "1", "b": 1.0, "c": -Infinity, "d": "NaN", "e": [], "f": {"g": 1}, "": null, "h": false}'
    fields_df = explode_fields(
        create_df(
            spark,
            [
                make_message(0, payload),
                make_message(1, payload[:-1]),
                make_message(2, "{}"),
            ],
            MESSAGE_SCHEMA,
        )
    )
    json_types = [
        "string",
        "decimal",
        "decimal",
        "string",
        "array",
        "object",
        "null",
        "boolean",
    ]
    assert_rows(
        fields_df.select("field", "json_type"),
        zip(["a", "b", "c", "d", "e", "f", "", "h"], json_types),
    )


def test_explode_fields_preserves_special_characters_in_keys(spark):
    keys = [" ", 'a" b', '"', "back\\", '\\" ', "é"]
    payload = json.dumps(dict.fromkeys(keys, "\\"))[:-1] + ', "c\\u0022 d": "1"}'
    fields_df = explode_fields(
        create_df(spark, [make_message(0, payload)], MESSAGE_SCHEMA)
    )
    assert_rows(
        fields_df.select("field", "json_type"),
        [(key, "string") for key in [*keys, 'c" d']],
    )


def test_published_events_match_ledger_without_labels(spark, odd_dir):
    started_at = int(time.time())
    events_df = queries.publish_transaction_events(spark, odd_dir)
    assert events_df.schema == PUBLISHED_EVENT_SCHEMA

    ledger_df = DataFolder(spark, odd_dir).ledger.drop("row_id")
    assert_rows(events_df.drop("timestamp", "transaction_id"), strip_labels(ledger_df))
    metadata = events_df.select("timestamp", "transaction_id").collect()
    assert all(
        started_at <= sent_at <= time.time() and UUID_PATTERN.fullmatch(txn_id)
        for sent_at, txn_id in metadata
    )
    assert len({txn_id for _, txn_id in metadata}) == len(metadata)


def test_csv_events_match_valid_records(spark, data_dir):
    events_df = queries.publish_csv_events(spark, data_dir)
    expected_sql = f"SELECT * EXCLUDE (status, isFraud, isFlaggedFraud) FROM ({CSV_INGEST_SQL}) WHERE status = 'ok'"
    assert_matches_sql(
        events_df.drop("timestamp", "transaction_id"), expected_sql, data_dir
    )
    assert (
        len(
            {
                row.transaction_id
                for row in events_df.collect()
                if UUID_PATTERN.fullmatch(row.transaction_id)
            }
        )
        == events_df.count()
    )


def test_payloads_are_strict_json_and_preserve_all_values(spark, odd_dir):
    ledger_df = strip_labels(DataFolder(spark, odd_dir).ledger)
    double_columns = {name for name, dtype in ledger_df.dtypes if dtype == "double"}
    decoded_rows = []
    for (payload,) in queries.json_encode(spark, odd_dir).collect():
        fields = json.loads(payload, parse_constant=pytest.fail)
        assert set(fields) <= set(ledger_df.columns)
        fields.update(
            {name: float(fields[name]) for name in double_columns & set(fields)}
        )
        decoded_rows.append([fields.get(name) for name in ledger_df.columns])
    assert_rows(decoded_rows, ledger_df)


def test_republishing_appends_events_with_traceable_ids(spark, tmp_path):
    ledger_df = create_ledger_df(spark, [payment()] * 3)
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    namespaces = [publish_payments(ledger_df, topic, ["row_id"]) for _ in range(2)]

    events = decode_events(topic.read()).collect()
    dfs_with_ids = [
        add_transaction_id(ledger_df, ["row_id"], namespace) for namespace in namespaces
    ]
    expected_ids = {row.transaction_id for df in dfs_with_ids for row in df.collect()}
    assert len(expected_ids) == len({row.message_id for row in events}) == 6
    assert {row.transaction_id for row in events} == expected_ids


def test_publishing_raises_on_missing_label_column_or_unwritable_topic(spark, tmp_path):
    ledger_df = create_ledger_df(spark, [payment()])
    with pytest.raises(ValueError, match="isFlaggedFraud"):
        publish_payments(
            ledger_df.drop("isFlaggedFraud"),
            FolderTopic(spark, str(tmp_path / "topic")),
        )

    (tmp_path / "file").touch()
    with pytest.raises(DeliveryError):
        publish_payments(
            ledger_df, FolderTopic(spark, str(tmp_path / "file" / "topic"))
        )


def test_corrupt_input_file_is_not_reported_as_delivery_error(spark, tmp_path):
    (tmp_path / "ledger.parquet").write_text("not Parquet")
    ledger_df = spark.read.schema(LEDGER_SCHEMA).parquet(
        str(tmp_path / "ledger.parquet")
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE") as exc_info:
        publish_payments(ledger_df, FolderTopic(spark, str(tmp_path / "topic")))
    assert exc_info.type is not DeliveryError


def test_client_settings_are_passed_to_kafka_and_omitted_from_repr(spark):
    # This password is a fake test value.
    spark_conf = {
        "spark.txnrisk.kafka.client.id": "usual",
        "spark.txnrisk.kafka.ssl.key.password": "made-up",
    }
    with session_settings(spark, spark_conf):
        topic = open_topic(
            spark, "kafka://a:9092", client_settings={"client.id": "publisher"}
        )
    expected_options = {
        "kafka.client.id": "publisher",
        "kafka.ssl.key.password": "made-up",
    }.items()
    assert (
        expected_options <= topic.write_options().items()
        and expected_options <= topic.read_options(LATEST).items()
    )
    assert "made-up" not in repr(topic)


def test_kafka_urls_map_to_connector_options(spark):
    default_topic = open_topic(spark, "kafka://a:9092,b:9092")
    named_topic = open_topic(spark, "kafka://a:9092/payments", 50)
    default_options = {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "transactions",
        "startingOffsets": "latest",
    }
    assert default_options.items() <= default_topic.read_options(LATEST).items()
    rate_limited_options = {
        "subscribe": "payments",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "50",
    }
    assert rate_limited_options.items() <= named_topic.read_options(EARLIEST).items()
    assert (
        named_topic.read_options(Start(time=START_TIME))["startingTimestamp"]
        == "1741392000000"
    )
    assert named_topic.write_options() == {
        "kafka.bootstrap.servers": "a:9092",
        "topic": "payments",
        "kafka.acks": "all",
    }


def test_kafka_message_ids_are_unique_and_increase_with_offset(spark):
    records = [
        {
            "partition": partition,
            "offset": offset,
            "timestamp": START_TIME + timedelta(seconds=offset),
            "value": b"{}",
        }
        for partition in (0, 1, 900)
        for offset in (0, 1, 2**33)
    ]
    kafka_df = create_df(
        spark,
        records,
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    messages_df = from_kafka_records(kafka_df)
    assert messages_df.schema == MESSAGE_SCHEMA

    ids = [row.message_id for row in messages_df.collect()]
    assert len(set(ids)) == 9 and all(
        ids[i] < ids[i + 1] < ids[i + 2] for i in (0, 3, 6)
    )
