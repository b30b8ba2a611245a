"""Test secret scanning against a Python regex reference. All credentials are fake test values."""

import hashlib
import random
import re

from tests.comparison import assert_rows
from tests.llm.corpus import (
    PASSWORD,
    make_document,
    create_documents_df,
    read_rows,
    write_corpus,
)
from txnrisk.llm.queries import secret_findings
from txnrisk.llm.secret_scan import redact_secrets, scan_secrets

PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}
HIGH_ENTROPY_TOKEN = "xY3kP9qLm2Rt8VwZb5NcD7hJ4s"


def expected_findings(row: dict) -> tuple:
    findings = sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, row["text"] or "")
        if len(match[1]) >= min_length
    )
    spans = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in findings)
    counts = [sum(span[-1] == kind for span in findings) for kind in PATTERNS]
    return row["doc_id"], *counts, hashlib.sha256(spans.encode()).hexdigest(), spans


def assert_equals_brute_force(spark, corpus_path):
    findings_df = secret_findings(spark, corpus_path).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    )
    assert_rows(findings_df, map(expected_findings, read_rows(corpus_path)))


def test_findings_match_brute_force(spark, corpus_dir):
    assert_equals_brute_force(spark, corpus_dir)


def test_adjacent_overlapping_and_short_candidates_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "Api_Key",
        "toKen",
        "=",
        ":",
        " ",
        "'",
        '"',
        "abc",
        "é",
        "\U0001f4b8",
        "\n",
        "0f" * 6,
        " AKIA",
    ]
    fragments += ["token=", "secret: ", "77777777"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)] + [
        f"{'ab12' * 8} " * 5000
    ]
    corpus_path = write_corpus(
        tmp_path,
        {"documents": [make_document(i, text) for i, text in enumerate(texts)]},
    )
    findings_df = secret_findings(spark, corpus_path).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"
    )
    assert_rows(
        findings_df, [expected_findings(row)[:-1] for row in read_rows(corpus_path)]
    )


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are fake test values.
    text = f"\U0001f4b8 Token = '{'0f' * 12}' passwd=short api_key:abcdef"
    findings_df = secret_findings(
        spark, write_corpus(tmp_path, {"documents": [make_document(1, text)]})
    )
    spans = "assign:2:35,hex:11:35,assign:50:64"
    assert_rows(
        findings_df.select("spans", "base_sha256"),
        [(spans, hashlib.sha256(spans.encode()).hexdigest())],
    )


def test_example_verdict_depends_on_distinct_owners_not_occurrences(spark):
    tutorial_docs = [
        make_document(i, f"password={PASSWORD}", source=f"owner{i % 5}")
        for i in range(7)
    ]
    leaked_docs = [
        make_document(10 + i % 3, f"password={PASSWORD[::-1]} and {i}", source=None)
        for i in range(30)
    ]
    docs_df = create_documents_df(
        spark, [*tutorial_docs, *leaked_docs, make_document(99, "passwd: xxxxxxxx")]
    )
    counts_df = (
        scan_secrets(docs_df)
        .selectExpr("inline(secrets)")
        .groupBy("verdict", "n_owners", "n_repositories")
        .count()
    )
    assert_rows(
        counts_df, [("example", 5, 7, 7), ("live", 1, 3, 30), ("weak", 1, 1, 1)]
    )


def test_redaction_skips_examples_and_widely_shared_opaque_tokens(spark):
    shared_docs = [
        make_document(i, f"{HIGH_ENTROPY_TOKEN} token={PASSWORD}", source=f"owner{i}")
        for i in range(5)
    ]
    private_doc = make_document(
        9,
        f"\U0001f4b8 {HIGH_ENTROPY_TOKEN[::-1]}, token={PASSWORD} secret='{'3fa9c01d' * 4}.x' é",
    )
    redacted_doc = make_document(
        9, f"\U0001f4b8 <SECRET>, token={PASSWORD} secret='<SECRET>' é"
    )
    result_df = redact_secrets(
        create_documents_df(
            spark, [*shared_docs, private_doc, private_doc, make_document(10, None)]
        )
    )
    assert_rows(
        result_df,
        [
            row.values()
            for row in [
                *shared_docs,
                redacted_doc,
                redacted_doc,
                make_document(10, None),
            ]
        ],
    )


def test_detects_opaque_token_with_single_digit_at_any_position(spark):
    letters = "xYkPqLmRtVwZbNcDhJsAeFg"
    findings_df = scan_secrets(
        create_documents_df(
            spark, [f"{letters[:pos]}7{letters[pos:]}" for pos in range(24)]
        )
    )
    assert_rows(
        findings_df.selectExpr("inline(secrets)").select("kind", "start", "end"),
        [("opaque", 0, 24)] * 24,
    )
