"""Filter documents using adaptive quality thresholds per language and source.

Typical word lengths and symbol ratios differ between German and English, or code forums and news. Each signal is
therefore summarised in a quantile sketch per language and source, and a document must fall within outlier fences
around its group's median. Unlike fixed percentile cutoffs, fences drop nothing from a clean group.

The sketch counts values in logarithmic bins (Masson, Rim and Lee, "DDSketch", 2019). Sketches merge by adding
counts, so the result does not depend on partitioning, and large groups benefit from map-side aggregation.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    min_by,
    percentile,
    posexplode,
    size,
    struct,
    try_divide,
    when,
)

from txnrisk.llm.documents import (
    join_by_row_key,
    pack_documents,
    map_texts,
    row_key,
    unpack_documents,
)
from txnrisk.llm.text_statistics import STATISTICS_TYPE, TextStatistics, measure_text
from txnrisk.operators.skew import lookup_join
from txnrisk.runtime import materialize


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two text statistics. `min_spread` is a lower bound on the interquartile range, which may be zero
    in a clean group. Low values are only flagged as outliers if the signal is `two_sided`.
    """

    name: str
    count: str
    per: str
    min_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        """The ratio; null for a text without words."""
        return try_divide(self.count, self.per)


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.02),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.05),
    QualitySignal("digits", "n_digits", "word_chars", 0.08),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.12),
)

# Distance from the median to each outlier fence, in interquartile ranges.
FENCE_WIDTH = 3.5

# Smaller groups fall back to language-level thresholds, then to corpus-level thresholds.
MIN_GROUP_DOCS = 50

# Base rules applied to every group: minimum word count and maximum percentage of repeated words.
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50

# Maximum relative error of the sketch quantiles, and the lower bound that values are clamped to.
SKETCH_ERROR, _LEAST_VALUE = 0.005, 1e-6
_BIN_RATIO = (1 + SKETCH_ERROR) / (1 - SKETCH_ERROR)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings: the signals, the fence width, and the minimum group size for per-group thresholds."""

    signals: Sequence[QualitySignal] = SIGNALS
    fence_width: float = FENCE_WIDTH
    min_group_docs: int = MIN_GROUP_DOCS


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's `doc_id`, `TextStatistics` fields, `base_failed`, `outliers` (signal names) and `kept`.

    Thresholds are inclusive. A text without words fails the base rules. Other columns are not returned.
    """
    return _apply_quality_rules(docs, rules).select(
        "key.doc_id", *TextStatistics._fields, "base_failed", "outliers", "kept"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass `evaluate_quality`, unchanged."""
    failed_keys = materialize(
        _apply_quality_rules(docs, rules).filter("NOT kept").select("key").distinct(),
        "failed",
    )
    return unpack_documents(
        join_by_row_key(pack_documents(docs, key=row_key()), failed_keys, "left_anti")
    )


def sketch_signals(
    stats: DataFrame, signals: Sequence[QualitySignal] = SIGNALS
) -> DataFrame:
    """Build quantile sketches from `group` and text statistics, as a `docs` count per `group`, `signal` and `bin`."""
    values = stats.select(
        "group", posexplode(array(*[s.value for s in signals])).alias("signal", "value")
    )
    bin_index = ceil(
        log(greatest("value", lit(_LEAST_VALUE))) / math.log(_BIN_RATIO)
    ).alias("bin")
    return (
        values.filter("value IS NOT NULL")
        .groupBy("group", "signal", bin_index)
        .agg(F.count("*").alias("docs"))
    )


def compute_merged_quartiles(sketches: DataFrame, group_col: str) -> DataFrame:
    """Merge sketches by `group_col` and compute the `docs` count and quartiles of each `signal`."""
    bins = percentile("bin", [0.25, 0.5, 0.75], frequency=col("docs")).alias("bins")
    merged = sketches.groupBy(group_col, "signal").agg(
        F.sum("docs").alias("docs"), bins
    )
    bin_midpoints = {
        f"q{i + 1}": F.pow(_BIN_RATIO, col("bins")[i]) * 2 / (1 + _BIN_RATIO)
        for i in range(3)
    }
    return merged.withColumns(bin_midpoints).drop("bins")


def _compute_group_quartiles(sketches: DataFrame, min_group_docs: int) -> DataFrame:
    """Return `quartiles` by signal for each `group`, using the narrowest enclosing scope with enough documents."""
    scopes = [
        struct(lit(width).alias("width"), lang.alias("lang"), source.alias("source"))
        for width, lang, source in [
            (0, col("group.lang"), col("group.source")),
            (1, col("group.lang"), lit(None)),
            (2, lit(None), lit(None)),
        ]
    ]
    scope = explode(array(*scopes)).alias("scope")
    quartiles = compute_merged_quartiles(sketches.select("*", scope), "scope")
    by_signal = map_from_entries(
        collect_list(struct("signal", struct("q1", "q2", "q3")))
    ).alias("quartiles")
    eligible_scopes = (
        quartiles.filter(f"docs >= {min_group_docs} OR scope.width = 2")
        .groupBy("scope")
        .agg(by_signal)
    )

    group_scopes = sketches.select("group").distinct().select("group", scope)
    candidates = lookup_join(
        group_scopes,
        materialize(eligible_scopes, "quartiles"),
        ["scope"],
        "group",
        "inner",
    )
    return candidates.groupBy("group").agg(
        min_by("quartiles", "scope.width").alias("quartiles")
    )


def _is_outlier(signal: QualitySignal, quartiles: Column, fence_width: float) -> Column:
    """Flag values outside the fences. Spread uses the quartile nearer the median, as bad data may skew the other."""
    median = quartiles["q2"]
    spread = greatest(
        2 * least(quartiles["q3"] - median, median - quartiles["q1"]),
        lit(signal.min_spread),
    )
    deviation = signal.value - median
    return (F.abs(deviation) if signal.two_sided else deviation) > fence_width * spread


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    stats_col = map_texts(docs.sparkSession, measure_text, STATISTICS_TYPE)
    stats = docs.select(
        row_key().alias("key"),
        struct("lang", "source").alias("group"),
        stats_col.alias("text"),
    )
    stats = materialize(stats.select("key", "group", "text.*"), "statistics")
    sketches = materialize(sketch_signals(stats, rules.signals), "sketches")
    thresholds = materialize(
        _compute_group_quartiles(sketches, rules.min_group_docs), "thresholds"
    )

    outliers = [
        when(
            _is_outlier(signal, col("quartiles")[signal_index], rules.fence_width),
            signal.name,
        )
        for signal_index, signal in enumerate(rules.signals)
    ]
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    return (
        lookup_join(stats, thresholds, ["group"], "key")
        .withColumns(
            {"base_failed": base_failed, "outliers": array_compact(array(*outliers))}
        )
        .withColumn("kept", ~col("base_failed") & (size("outliers") == 0))
    )
