"""Detect credentials and distinguish live secrets from widely copied examples.

Regex patterns extract candidates, then distinct owners and repositories are counted per SHA-256 hash across the
corpus. A value shared by many owners is treated as a tutorial example, while a high-entropy value with few owners is
probably live. Only built-in Spark expressions are used. The few documents with a match are split off first, so all
others avoid shuffles and joins regardless of corpus size.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    inline_outer,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from txnrisk.llm.documents import (
    join_by_row_key,
    pack_documents,
    replace_spans,
    row_key,
    unpack_documents,
    unpack_with_text,
    text_or_empty,
)
from txnrisk.operators.skew import salted_join
from txnrisk.runtime import materialize


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    The secret is capture group `group`, which must end the match and have at least `min_length` characters.
    Rules that are not `certain` produce many false positives, so only their 'live' findings are reported.
    `hint` is a cheaper prefilter pattern that must match every text containing such a secret.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    certain: bool = True
    hint: str | None = None

    def occurs_in(self, text: Column) -> Column:
        """Check whether the text may contain this kind of secret. Allows false positives but no false negatives."""
        return (
            text.rlike(self.hint) & text.rlike(self.pattern)
            if self.hint
            else text.rlike(self.pattern)
        )


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

RULES = (
    SecretRule(
        "assign",
        _ASSIGNMENT_PATTERN,
        group=2,
        min_length=6,
        hint=r"""[:=]\x20*+["']?[A-Za-z0-9+/_.=-]{6}""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    # A long token with digits and mixed-case letters, typical of base62 and base64 keys.
    SecretRule(
        "opaque",
        r"(?<![\w+/-])(?=[\w+/-]{24})(?=[\w+/-]*?\d)(?=[\w+/-]*?[a-z])(?=[\w+/-]*?[A-Z])[\w+/-]+={0,2}",
        certain=False,
        hint=r"\d(?:[\w+/-]{12}|(?<=[\w+/-]{12}))",
    ),
)

# Minimum number of distinct owners for a value to be classified as an example.
MIN_EXAMPLE_OWNERS = 5

# Minimum Shannon entropy, summed over all characters, for a value to be classified as live.
MIN_LIVE_ENTROPY_BITS = 32.0

REDACTION_PLACEHOLDER = "<SECRET>"


def scan_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repo_col: str = "doc_id",
    min_example_owners: int = MIN_EXAMPLE_OWNERS,
) -> DataFrame:
    """Add `secrets`, an array of the findings in the text, sorted by `match_start` and then by `RULES` order.

    A finding has `start` and `end` in code points, `kind`, `secret_sha256`, the corpus-wide `n_owners` and
    `n_repositories` of its value, and a `verdict`: 'example' if it has at least `min_example_owners` owners, else
    'live' if it has high entropy, else 'weak'. Duplicates within a repository count once, and all rows with a null
    owner count as one owner.

    `start` is the offset of the value; `match_start` is that of the full match, e.g. including an assignment's name.
    """
    return unpack_documents(
        _with_secrets(docs, owner_col, repo_col, min_example_owners),
        secrets=col("secrets"),
    )


def redact_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repo_col: str = "doc_id",
    min_example_owners: int = MIN_EXAMPLE_OWNERS,
) -> DataFrame:
    """Return all documents with non-example findings replaced by `REDACTION_PLACEHOLDER`. Other text is unchanged."""
    to_redact = F.filter("secrets", lambda secret: secret["verdict"] != "example")
    redacted = when(
        size(to_redact) > 0,
        replace_spans(col("doc.text"), to_redact, REDACTION_PLACEHOLDER),
    )
    return unpack_with_text(
        _with_secrets(docs, owner_col, repo_col, min_example_owners), redacted
    )


def find_candidates(
    docs: DataFrame, owner_col: str = "source", repo_col: str = "doc_id"
) -> DataFrame:
    """Return one row per distinct document and match: `key`, `owner`, `repository`, `rule`, span, hash and `bits`."""
    doc_cols = ["key", "owner", "repository"]
    matches = docs.select(
        row_key().alias("key"),
        col(owner_col).alias("owner"),
        col(repo_col).alias("repository"),
        concat(
            *[
                _extract_matches(text_or_empty(), rule_index)
                for rule_index in range(len(RULES))
            ]
        ).alias("matches"),
    )
    # A plain `inline` would make Spark add a filter for empty arrays, which evaluates the patterns a second time.
    exploded = (
        matches.select(*doc_cols, inline_outer("matches"))
        .filter("rule IS NOT NULL")
        .distinct()
    )
    end = (
        F.sum("advance")
        .over(Window.partitionBy(*doc_cols, "rule").orderBy("place"))
        .cast("int")
    )
    spans = exploded.withColumn("end", end).filter("secret_sha256 IS NOT NULL")
    start_exprs = ["end - length AS start", "end - match_length AS match_start"]
    return spans.selectExpr(
        *doc_cols, "rule", *start_exprs, "end", "secret_sha256", "bits"
    )


def count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Compute `n_owners` and `n_repositories` per `secret_sha256`. Hot keys are pre-aggregated before each shuffle."""
    occurrences = candidates.select("secret_sha256", "owner", "repository").distinct()
    by_owner = occurrences.groupBy("secret_sha256", "owner").count()
    return by_owner.groupBy("secret_sha256").agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )


def _extract_matches(text: Column, rule_index: int) -> Column:
    """Extract a rule's matches. `advance` is the distance between match ends; values below `min_length` get no hash."""
    rule = RULES[rule_index]
    pattern = lit(rule.pattern)

    def build_candidate(match: Column, match_index: Column) -> Column:
        secret = match["secret"]
        return struct(
            lit(rule_index).alias("rule"),
            match_index.alias("place"),
            match["advance"].alias("advance"),
            F.length(secret).alias("length"),
            match["match_length"].alias("match_length"),
            when(F.length(secret) >= rule.min_length, sha2(secret, 256)).alias(
                "secret_sha256"
            ),
            _entropy_bits(secret).alias("bits"),
        )

    def parse_match(match: Column, gap: Column) -> Column:
        secret = (
            regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        length = F.length(match)
        return struct(
            secret.alias("secret"),
            length.alias("match_length"),
            (F.length(gap) + length).alias("advance"),
        )

    matches = zip_with(
        regexp_extract_all(text, pattern, 0), split(text, pattern), parse_match
    )
    candidates = transform(
        F.filter(matches, lambda match: match["secret"].isNotNull()), build_candidate
    )
    return when(rule.occurs_in(text), candidates).otherwise(array())


def _entropy_bits(secret: Column) -> Column:
    def add_char_entropy(acc: Column, char: Column) -> Column:
        count = F.length(secret) - F.length(replace(secret, char))
        return acc + count * log2(F.length(secret) / count)

    return aggregate(array_distinct(split(secret, "")), lit(0.0), add_char_entropy)


def _with_secrets(
    docs: DataFrame, owner_col: str, repo_col: str, min_example_owners: int
) -> DataFrame:
    has_match = reduce(or_, (rule.occurs_in(text_or_empty()) for rule in RULES))
    matched_docs = materialize(docs.filter(has_match), "suspects")
    candidates = materialize(
        find_candidates(matched_docs, owner_col, repo_col), "candidates"
    )
    verdict = (
        when(col("n_owners") >= min_example_owners, "example")
        .when(col("bits") >= MIN_LIVE_ENTROPY_BITS, "live")
        .otherwise("weak")
    )
    kind, certain = (
        lit([getattr(rule, field) for rule in RULES])[col("rule")]
        for field in ("kind", "certain")
    )
    with_counts = salted_join(
        candidates,
        count_owners_and_repositories(candidates),
        ["secret_sha256"],
        struct("key", "start"),
    )
    findings = with_counts.withColumns({"kind": kind, "verdict": verdict}).filter(
        certain | (col("verdict") == "live")
    )

    finding = struct(
        "start",
        "end",
        "kind",
        "secret_sha256",
        "n_owners",
        "n_repositories",
        "verdict",
        "match_start",
    )
    sorted_findings = sort_array(
        collect_set(struct("match_start", "rule", finding.alias("finding")))
    )["finding"]
    secrets_by_key = materialize(
        findings.groupBy("key").agg(sorted_findings.alias("secrets")), "secrets"
    )
    annotated = join_by_row_key(
        pack_documents(matched_docs, key=row_key()), secrets_by_key
    ).select("doc", "secrets")
    all_docs = annotated.unionByName(
        pack_documents(docs.filter(~has_match)), allowMissingColumns=True
    )
    return all_docs.withColumn("secrets", coalesce("secrets", array()))
