"""Generate a complete data folder of edge-case rows. All data, including the corrupted text, is synthetic."""

import json
import random
from collections.abc import Mapping
from datetime import timedelta
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq

from tests.rows import (
    CSV_HEADER,
    INF,
    NAN,
    NOON_EPOCH_SECONDS,
    START_TIME,
    create_arrow_table,
    csv_line,
    make_event,
    generate_training_payments,
    make_message,
)
from txnrisk.schemas import PUBLISHED_EVENT_SCHEMA
from txnrisk.sources.data_folder import TABLE_SCHEMAS

_EDGE_CASE_AMOUNTS = [None, NAN, INF, -INF, 0.0, -0.0, -25.5, 0.004]
_EDGE_CASE_NAMES = [
    None,
    "",
    " C1",
    "NA",
    'say "hi", twice',
    "Zoë",
    "\uff5e",
    "\U0001f4b8",
    "x" * 3000,
]
_EDGE_CASE_VALUES = {
    "step": [None, 0, -30, 24, 25, 168, 169],
    "type": [
        None,
        "",
        "transfer",
        "TRANSFER ",
        "D\u00c9BIT",
        "DE\u0301BIT",
        "\uff5e",
        "\U0001f4b8",
        "it's",
    ],
    **dict.fromkeys(
        [
            "amount",
            "oldbalanceOrg",
            "newbalanceOrig",
            "oldbalanceDest",
            "newbalanceDest",
        ],
        _EDGE_CASE_AMOUNTS,
    ),
    **dict.fromkeys(["nameOrig", "nameDest", "transaction_id"], _EDGE_CASE_NAMES),
    "isFraud": [None, 2, -1],
    "isFlaggedFraud": [None, 1, 1, 2],
    "timestamp": [None, 0, -1, -86_401, NOON_EPOCH_SECONDS, 10**13],
    "fraud_probability": [NAN, 0.0, 1.0, 0.95, 0.95, 1.5, -0.5, INF],
}
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"\xff\xfe",
    "oops",
    "null",
    "[1, 2]",
    "{}",
    '{"step": 1, "amo',
    '{"step": 1} x',
]
_MALFORMED_LINES = [
    "",
    "   ",
    "1,2,3",
    "1,PAYMENT,inf,a,1,1,b,1,1,0,0",
    "1.5,PAYMENT,1,a,1,1,b,1,1,0,0",
    CSV_HEADER + ",x",
]


def write_data_folder(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write each table to the data folder as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


@cache
def odd_tables() -> dict[str, list[dict]]:
    """Generate edge-case rows for each table, with many duplicates and skew: a third of payments go to one account."""
    rng = random.Random(1)
    raw_rows = _with_duplicates(
        _inject_edge_cases(generate_training_payments(900, 0.15, seed=1), rng), rng
    )
    events = _with_duplicates(_inject_edge_cases(_generate_events(rng), rng), rng)
    training_rows = generate_training_payments(2000, 0.4, seed=2)
    for row in rng.sample(training_rows, 30):
        row.update(
            type=rng.choice(_EDGE_CASE_VALUES["type"][1:]),
            amount=rng.choice([0.0, -25.5]),
            nameDest='a "b", c',
        )
    return {
        "raw_transactions": [
            {**row, "row_id": 3 * i - 50} for i, row in enumerate(raw_rows)
        ],
        "raw_csv_lines": _generate_csv_lines(
            _inject_edge_cases(generate_training_payments(900, 0.2, seed=3), rng)
            + raw_rows[:200],
            rng,
        ),
        "training_transactions": sorted(training_rows, key=lambda row: row["isFraud"]),
        "topic_messages": _generate_messages(events, rng),
        "scored_transactions": _with_duplicates(
            _inject_edge_cases(
                [_generate_scored_row(row, rng) for row in events[:350]], rng
            ),
            rng,
        ),
        "saved_models": [
            _model(7, 5, ["TRANSFER", "", "it's"], rng),
            _model(2, 5, [], rng),
            *_generate_later_models(rng),
        ],
    }


def _inject_edge_cases(rows: list[dict], rng: random.Random) -> list[dict]:
    """Return a copy of the rows with an edge-case value in one random column of every third row."""
    mutated_rows = [dict(row) for row in rows]
    for row in mutated_rows[::3]:
        column = rng.choice([column for column in row if column in _EDGE_CASE_VALUES])
        row[column] = rng.choice(_EDGE_CASE_VALUES[column])
    return mutated_rows


def _with_duplicates(rows: list[dict], rng: random.Random) -> list[dict]:
    """Return the rows in random order with duplicates added. Some duplicates differ in a label or account name."""
    duplicates = [dict(row) for row in rng.choices(rows, k=len(rows) // 5)]
    for row in duplicates[::2]:
        row.update(
            {
                column: value
                for column, value in [("isFraud", 1), ("nameDest", "C7")]
                if column in row
            }
        )
    all_rows = rows + _inject_edge_cases(duplicates, rng) + [rows[1]] * 40
    return rng.sample(all_rows, len(all_rows))


def _generate_events(rng: random.Random) -> list[dict]:
    events = []
    for row in generate_training_payments(500, 0.3, seed=4):
        fields = {
            name: row[name] for name in PUBLISHED_EVENT_SCHEMA.names if name in row
        }
        event_ts = int(START_TIME.timestamp()) + 300 * rng.randrange(400)
        events.append(
            make_event(
                **fields, timestamp=event_ts, transaction_id=f"id-{row['row_id']}"
            )
        )
        if row["type"] == "TRANSFER":
            cashout_ts = event_ts + rng.choice([-1, 0, 1800, 3600, 3601])
            cashout = {
                "type": "CASH_OUT",
                "nameOrig": row["nameDest"],
                "amount": row["amount"],
                "timestamp": cashout_ts,
            }
            events.append(make_event(**cashout, transaction_id=f"out-{row['row_id']}"))
    return events


def _generate_messages(events: list[dict], rng: random.Random) -> list[dict]:
    type_mismatches = [
        make_event(step=1.0),
        make_event(amount="2.5"),
        make_event(amount="NaN"),
        make_event(timestamp=True),
        make_event(type=17),
    ]
    json_variants = [
        make_event(note={"step": [1, None]}, Step=2),
        json.dumps(make_event(type="Ünï"), indent=1, ensure_ascii=False),
    ]
    payloads = events + type_mismatches + json_variants + _MALFORMED_PAYLOADS
    return [
        make_message(2 * i, payload, rng.choice([0, 0, 1, 5]), 180.5 * i)
        for i, payload in enumerate(payloads)
    ]


def _generate_csv_lines(records: list[dict], rng: random.Random) -> list[dict]:
    lines = [
        csv_line(record) for record in _with_duplicates(records, rng)
    ] + _MALFORMED_LINES
    lines.append(' 7 ,"NA",+1.5e3,"a",.5,5.,null,"N/A",nan,"0",-0')
    rng.shuffle(lines)
    files = {
        "first.csv": [CSV_HEADER, *lines[:1000]],
        "second.csv": [CSV_HEADER, *lines[1000:]],
        "bare.csv": [CSV_HEADER],
    }
    file_line_pairs = [
        (name, line) for name, file_lines in files.items() for line in file_lines
    ]
    return [
        {"line_id": i, "file_name": name, "line": line}
        for i, (name, line) in enumerate(file_line_pairs)
    ]


def _generate_scored_row(event: dict, rng: random.Random) -> dict:
    probability = rng.randrange(1, 200) / 200
    selected_fields = {
        name: event[name]
        for name in ("transaction_id", "timestamp", "step", "type", "amount")
    }
    return selected_fields | {
        "prediction": float(probability > 0.5),
        "fraud_probability": probability,
    }


def _generate_later_models(rng: random.Random) -> list[dict]:
    return [
        _model(8, 20.0001, ["PAYMENT"], rng),
        _model(9, 12, ["CASH_OUT", "D\u00c9BIT", "TRANSFER"], rng),
    ]


def _model(
    model_id: int, offset_hours: float, type_labels: list[str], rng: random.Random
) -> dict:
    weights = [
        0.0,
        rng.uniform(2e-4, 4e-4),
        *(rng.uniform(-1e-4, 1e-4) for _ in range(5)),
        0.0,
    ]
    return {
        "model_id": model_id,
        "saved_at": START_TIME + timedelta(hours=offset_hours),
        "type_labels": type_labels,
        "coefficients": weights + [rng.uniform(-1, 1) for _ in type_labels],
        "intercept": -1.0,
    }
