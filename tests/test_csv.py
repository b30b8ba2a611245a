"""Test CSV reading and writing. The malformed lines are synthetic."""

import gzip

import pytest
from pyspark.errors import PySparkException

from tests.comparison import assert_rows
from tests.rows import CSV_HEADER, INF, NAN, csv_line, create_df, payment
from txnrisk.runtime import session_settings
from txnrisk.schemas import CSV_LINE_SCHEMA, DOUBLE, LEDGER_SCHEMA, STRING, schema_of
from txnrisk.sources.csv_files import read_csv, write_csv
from txnrisk.sources.csv_lines import (
    infer_column_types,
    land_files,
    land_lines,
    parse_lines,
    read_lines,
)

NOTE_SCHEMA = schema_of(text=STRING, number=DOUBLE)


def create_lines_df(spark, lines):
    return create_df(
        spark,
        [
            {"line_id": i, "file_name": "a.csv", "line": line}
            for i, line in enumerate(lines)
        ],
        CSV_LINE_SCHEMA,
    )


@pytest.mark.parametrize(
    ("column", "readable", "unreadable"),
    [
        (
            "step",
            {" +7 ": 7, "-2147483648": -(2**31), "007": 7, "NA": None, "": None},
            [
                "1.0",
                "1.",
                "1e2",
                "2147483648",
                "\t1",
                "1 2",
                "+",
                " ",
                " NA",
                "0x1",
                "1L",
                "١",
            ],
        ),
        (
            "amount",
            {
                " -1.5E+3 ": -1500.0,
                ".5": 0.5,
                "5.": 5.0,
                "3": 3.0,
                "nan": None,
                "NULL": None,
            },
            [
                "inf",
                "Infinity",
                "NAN",
                "1.5f",
                "1d",
                "0x1p3",
                "1e",
                ".",
                "e5",
                "1_000",
                "1,5",
                "$5",
                "1.5\t",
                "--1",
            ],
        ),
    ],
)
def test_parses_valid_numbers_and_flags_invalid_ones(
    spark, column, readable, unreadable
):
    lines_df = create_lines_df(
        spark,
        [csv_line(payment(**{column: cell})) for cell in [*readable, *unreadable]],
    )
    outcomes = [("ok", value, "C1") for value in readable.values()] + [
        ("bad_number", None, None)
    ] * len(unreadable)
    expected = [(i, *outcome) for i, outcome in enumerate(outcomes)]
    assert_rows(
        parse_lines(lines_df).select("line_id", "status", column, "nameOrig"), expected
    )


def test_preserves_string_values_verbatim(spark):
    names = [
        " padded ",
        'a "b", c',
        '"',
        "back\\slash",
        "#hash",
        "Zoë",
        "na",
        "x" * 50_000,
    ]
    parsed_df = parse_lines(
        create_lines_df(spark, [csv_line(payment(nameDest=name)) for name in names])
    )
    assert_rows(parsed_df.select("line_id", "nameDest"), enumerate(names))


def test_parser_handles_excessive_delimiters(spark):
    commas = "," * 21_000
    lines_df = create_lines_df(
        spark,
        [
            commas,
            csv_line(payment(nameDest=f'"{commas}')),
            f'"x,"y{commas}y"',
            commas[:20_479],
        ],
    )
    parsed_df = parse_lines(lines_df).select("line_id", "status", "nameDest")
    assert_rows(
        parsed_df,
        [(1, "ok", f'"{commas}'), *[(i, "bad_cell_count", None) for i in (0, 2, 3)]],
    )
    assert infer_column_types(lines_df).count() == len(LEDGER_SCHEMA)


def test_landing_quarantines_malformed_lines(spark, tmp_path):
    valid_line = csv_line(payment())
    lines = [
        CSV_HEADER,
        valid_line,
        "  ",
        valid_line + ",",
        valid_line[:-2],
        "x" + valid_line,
        valid_line,
        "x," + valid_line,
    ]
    landing = land_lines(create_lines_df(spark, lines), str(tmp_path / "landing"))

    assert_rows(landing.records, [(i, *payment().values()) for i in (1, 6)])
    reasons = {
        3: "bad_cell_count",
        4: "bad_cell_count",
        5: "bad_number",
        7: "bad_cell_count",
    }
    assert_rows(
        landing.quarantine,
        [(i, "a.csv", lines[i], reason) for i, reason in reasons.items()],
    )


@pytest.mark.parametrize("split_bytes", ["700", "1000000"])
def test_line_ids_follow_file_order_regardless_of_partition_size(
    spark, tmp_path, split_bytes
):
    content = [CSV_HEADER, *(csv_line(payment(step=step)) for step in range(60))]
    (tmp_path / "a.csv").write_text("\r\n".join(content[:20]))
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress("\n".join(content).encode()))
    (tmp_path / "c.csv").write_text("\n".join(content) + "\n")

    file_lines = [("a.csv", line) for line in content[:20]] + [
        (name, line) for name in ("b.csv.gz", "c.csv") for line in content
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert_rows(
            read_lines(spark, str(tmp_path)),
            [(i, *line, CSV_HEADER) for i, line in enumerate(file_lines, 1)],
        )


def test_headers_allow_quoted_reordered_and_extra_but_not_missing_columns(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    record = payment(step=2) | {"Branch no": "07"}
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(f"{CSV_HEADER}\n{csv_line(payment())}")
    csv_rows = [
        [f'"{name}"' for name in reversed(record)],
        map(str, reversed(record.values())),
    ]
    (input_dir / "b.csv").write_text("\n".join(map(",".join, csv_rows)))
    landing = land_files(spark, str(input_dir), str(tmp_path / "landing"))
    assert_rows(
        landing.outcomes,
        [(2, "ok", *payment().values(), None), (4, "ok", *record.values())],
    )

    (input_dir / "c.csv").write_text(CSV_HEADER.replace("step,type", "type"))
    with pytest.raises(ValueError, match="c.csv lacks"):
        land_files(spark, str(input_dir), str(tmp_path / "landing"))


def test_csv_round_trip(spark, tmp_path):
    lossless_rows = [
        (" a ", 0.1 + 0.2),
        ('say "hi", twice', 1e-300),
        ("two\nlines", -INF),
        ("c\r\nd", 1.0),
        ("NA", 1e22),
    ]
    rows = [
        dict(zip(NOTE_SCHEMA.names, row))
        for row in [*lossless_rows, ("", 2.0), ("\\", NAN)]
    ]
    path = str(tmp_path / "notes")
    write_csv(create_df(spark, rows * 2, NOTE_SCHEMA), path, "notes")
    write_csv(create_df(spark, rows, NOTE_SCHEMA), path, "notes")

    actual = read_csv(spark, path, NOTE_SCHEMA, missing=[""], multiline=True).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(
        [*lossless_rows, (None, 2.0), ("\\", None)], key=repr
    )


def test_schema_inference_ignores_missing_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"whole,huge,a.b,text,void\n1,{2**63},2,3,NA\nNA,1,-inf,3x,\n-3,null,1e3,,nan\n"
    )
    df = read_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
        "string",
    ]
    assert_rows(
        df,
        [
            (1, 2.0**63, 2.0, "3", None),
            (None, 1.0, -INF, "3x", None),
            (-3, None, 1e3, None, None),
        ],
    )


@pytest.mark.parametrize("cell", ["much", "1.5f", "inf"])
def test_read_csv_raises_on_type_mismatch(spark, tmp_path, cell):
    (tmp_path / "a.csv").write_text(f"text,number\na,{cell}\n")
    with pytest.raises(PySparkException, match=f"cannot read {cell} as double"):
        read_csv(spark, str(tmp_path), NOTE_SCHEMA).collect()
