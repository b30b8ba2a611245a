"""Queries that run each operator with its production settings on the full tables of a corpus folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from txnrisk.llm import toxicity
from txnrisk.llm.corpus_folder import CorpusFolder
from txnrisk.llm.decontamination import find_contamination
from txnrisk.llm.labels import in_fold
from txnrisk.llm.language_model import score_texts
from txnrisk.llm.mixing import MixConfig, plan_mix, round_robin_weights
from txnrisk.llm.quality_classifier import fit_quality_model, score_quality
from txnrisk.llm.quality_rules import evaluate_quality
from txnrisk.llm.secret_scan import RULES, scan_secrets
from txnrisk.llm.simhash import group_near_duplicates
from txnrisk.llm.token_counts import count_tokens, read_rank_file

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
QUALITY_THRESHOLD = 0.7
MIX_CONFIG = MixConfig(round_robin_weights([1, 2, 3]), share=1.0, max_epochs=3)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind and verdict, all spans, and a digest of the `certain` spans."""
    certain_kinds = [rule.kind for rule in RULES if rule.certain]

    def filter_by(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_span(secret: Column) -> Column:
        return concat_ws(":", secret["kind"], secret["match_start"], secret["end"])

    def format_spans(secrets: Column) -> Column:
        return array_join(transform(secrets, format_span), ",")

    return scan_secrets(
        CorpusFolder(spark, data_dir).documents.select("doc_id", "text", "source")
    ).select(
        "doc_id",
        *[
            size(filter_by("kind", kind)).cast("bigint").alias(f"n_{kind}")
            for kind in certain_kinds
        ],
        sha2(format_spans(filter_by("kind", *certain_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        *[
            size(filter_by("verdict", name)).cast("bigint").alias(f"n_{name}")
            for name in ("live", "weak", "example")
        ],
    )


def toxicity_model(corpus: CorpusFolder) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the corpus labels, holding out one fifth for evaluation."""
    return toxicity.fit_toxicity_model(
        corpus.documents, corpus.labels.filter(~in_fold(5, 0))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its total and misspelt counts of abusive terms."""
    corpus = CorpusFolder(spark, data_dir)
    return toxicity.score_toxicity(corpus.documents, toxicity_model(corpus)).select(
        *_prediction_columns(in_fold(5, 0), toxicity.THRESHOLD),
        size("hits").cast("bigint").alias("n_hits"),
        size(F.filter("hits", lambda hit: hit["edits"] > 0))
        .cast("bigint")
        .alias("n_misspelt"),
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count words and greedy WordPiece tokens per document. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    vocab = read_rank_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    token_counts = count_tokens(CorpusFolder(spark, data_dir).documents, vocab)
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark items, and a digest of the matched item ids."""
    corpus = CorpusFolder(spark, data_dir)
    return find_contamination(
        corpus.documents.select("doc_id", "text"), corpus.benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count taken from each document for a corpus-sized mix with round-robin source weights 1, 2, 3."""
    mix_plan = plan_mix(CorpusFolder(spark, data_dir).documents, MIX_CONFIG)
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint, with the minimum id and size of its near-duplicate group."""
    groups = group_near_duplicates(CorpusFolder(spark, data_dir).documents)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out a quarter of the labels for evaluation."""
    corpus = CorpusFolder(spark, data_dir)
    held_out = in_fold(4, 2)
    model = fit_quality_model(corpus.documents, corpus.labels.filter(~held_out))
    return score_quality(corpus.documents, model).select(
        *_prediction_columns(held_out, QUALITY_THRESHOLD)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus and a unigram baseline."""
    scores = score_texts(
        CorpusFolder(spark, data_dir).documents, is_training=~in_fold(7, 2)
    )
    counts = ["n_tokens", "n_known", "train_tokens"]
    return scores.selectExpr(
        "doc_id",
        "NOT trained_on AS held_out",
        *counts,
        "unigram_score AS base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules for its language and source, and its outlier signals."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = evaluate_quality(CorpusFolder(spark, data_dir).documents)
    return evaluated.select("doc_id", *counts, "base_failed", "kept", "outliers")


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    return [
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    ]
