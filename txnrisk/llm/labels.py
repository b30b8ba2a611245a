"""Sample and deduplicate labelled documents for classifier training."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    explode_outer,
    lit,
    size,
    struct,
)

from txnrisk.llm.documents import map_texts, text_or_empty
from txnrisk.llm.simhash import shingle_hashes
from txnrisk.operators.sampling import exact_sample_condition
from txnrisk.runtime import materialize

# Classifiers are fitted on a uniform sample of at most this many labelled documents.
MAX_TRAINING_DOCS = 50_000

# Near-duplicate detection: the number of shingle hashes in each bottom-k sketch, and the words per shingle.
_MARKS, _MARK_WORDS = 16, 5


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, is `fold`. Null ids are hashed as ''."""
    return crc32(coalesce(col("doc_id").cast("string"), lit(""))) % num_folds == fold


def sample_labelled_docs(
    docs: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    max_docs: int = MAX_TRAINING_DOCS,
) -> DataFrame:
    """Materialize a deterministic sample of at most `max_docs` ids with their `text` and `label` (0 or 1).

    Null ids and labels other than 0 and 1 are ignored. Duplicate ids resolve to the maximum label and minimum text.
    """
    valid_df = labels_df.filter(
        col("doc_id").isNotNull() & col(label_col).cast("int").isin(0, 1)
    )
    sample_df = valid_df.groupBy("doc_id").agg(
        F.max(col(label_col).cast("int")).alias("label")
    )
    population = sample_df.count()
    if population > max_docs:
        sample_df = sample_df.filter(
            exact_sample_condition(
                sample_df, ["doc_id"], max_docs, population=population
            )
        )
    texts_df = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample_df), "doc_id"
    )
    return materialize(
        texts_df.groupBy("doc_id", "label").agg(F.min("text").alias("text")), "labelled"
    )


def deduplicate_sample(sample_df: DataFrame) -> DataFrame:
    """Drop near-duplicates from a `sample_labelled_docs` result, so copied or lightly edited texts count only once.

    A document is kept if most hashes in its sketch appear in no sketch with a lower id and the same label.
    """

    def compute_sketch(text: bytes) -> np.ndarray:
        return np.unique(shingle_hashes(text, _MARK_WORDS).view(np.int64))[:_MARKS]

    sketches_df = sample_df.withColumn(
        "marks", map_texts(sample_df.sparkSession, compute_sketch, "array<bigint>")
    )
    owner = struct("doc_id", size("marks").alias("marks")).alias("holder")
    hash_groups = sketches_df.select(
        "label", owner, explode_outer("marks").alias("mark")
    ).groupBy("label", "mark")
    owned_counts_df = (
        hash_groups.agg(F.min("holder").alias("holder"))
        .groupBy("holder.doc_id", "holder.marks")
        .count()
    )
    retained_ids_df = materialize(
        owned_counts_df.filter("2 * count > marks").select("doc_id"), "originals"
    )
    return sample_df.join(broadcast(retained_ids_df), "doc_id")
