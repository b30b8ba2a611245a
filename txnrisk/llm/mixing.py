"""Mix the sources of a corpus to target weights, using exact word counts.

Each source gets a word budget. Its documents are sampled in hash order until the budget is met: all of them once per
full epoch, then a prefix for the final partial epoch. The hash space is split into ranges. One task sorts each range
and computes its cumulative word count, which is then offset by the total size of the preceding ranges.

These prefix sums give the cutoff at which each budget runs out. Documents are then only compared against that cutoff,
so hashes and sizes are shuffled, but text is not.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    split,
    struct,
    to_json,
    when,
    xxhash64,
)

from txnrisk.functions.constants import create_literal_df
from txnrisk.llm.documents import (
    WHITE_SPACE,
    with_group_row_number,
    pack_documents,
    row_key,
    unpack_documents,
    unpack_with_text,
    text_or_empty,
)
from txnrisk.operators.ranking import with_positions
from txnrisk.operators.sampling import DEFAULT_SEED, with_duplicate_index
from txnrisk.operators.skew import lookup_join
from txnrisk.runtime import materialize, get_shuffle_partitions
from txnrisk.schemas import DOUBLE, STRING, schema_of

# Ranges are hash-partitioned, so many are needed per task to spread a large source evenly.
_RANGES_PER_TASK = 8

# Adds `weight` to a DataFrame with one row per `source`. The `group` struct wraps `source` for null-safe joins.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, defaulting to `others` for unlisted sources."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        rows = [
            {"group": {"source": source}, "weight": weight}
            for source, weight in weights.items()
        ]
        weights_df = create_literal_df(
            sources_df.sparkSession,
            rows,
            schema_of(group=schema_of(source=STRING), weight=DOUBLE),
        )
        return sources_df.join(broadcast(weights_df), "group", "left").fillna(
            {"weight": others}
        )

    return assign_weights


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        weight_index = ((col("position") - 1) % len(weights)).cast("int")
        ranked_df = with_positions(sources_df, [asc_nulls_last("source")])
        return ranked_df.withColumn(
            "weight", lit([float(weight) for weight in weights])[weight_index]
        )

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a mix of `share` times the corpus word count, divided among the sources by weight.

    Each source is capped at `max_epochs` epochs. Any shortfall is redistributed to the other sources by weight, and
    the mix is smaller than requested if they reach their caps too. Sources without a positive weight are excluded.
    """

    weigh: WeightFunction
    share: float = 1.0
    max_epochs: int = 3
    seed: int = DEFAULT_SEED


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's `doc_id`, `source` and `size` in words, its source's `source_size` and `target`, and `taken`.

    `taken` is the number of words sampled from the row across all epochs, and sums to each source's rounded target.
    Duplicate rows are adjacent in the sampling order. Other columns are dropped.
    """
    sizes_df = materialize(
        _with_sampling_order(docs, config.seed).withColumn(
            "doc", struct("doc.doc_id", "doc.source")
        ),
        "sizes",
    )
    plan_df = _with_sampled_words(sizes_df, _compute_cutoffs(sizes_df, config))
    return unpack_documents(
        plan_df,
        **{name: col(name) for name in ("size", "source_size", "target", "taken")},
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix, with one row per sampled document and zero-based `epoch`, and its `size` in words.

    The document at a source's cutoff is truncated after its last sampled word. Texts with no words are excluded.
    """
    keyed_df = _with_sampling_order(docs, config.seed)
    sampled_df = _with_sampled_words(
        keyed_df, _compute_cutoffs(keyed_df, config)
    ).filter("taken > 0")
    exploded_df = sampled_df.withColumn(
        "epoch", expr("explode(sequence(0, int((taken - 1) DIV size)))")
    )
    word_count = least("size", col("taken") - col("epoch") * col("size"))
    segments = split("doc.text", f"(?<=[^{WHITE_SPACE}])(?=[{WHITE_SPACE}])")
    truncated_text = when(
        word_count < col("size"),
        array_join(F.slice(segments, 1, word_count.cast("int")), ""),
    )
    return unpack_with_text(
        exploded_df, truncated_text, epoch=col("epoch"), size=word_count
    )


def _with_sampling_order(docs: DataFrame, seed: int) -> DataFrame:
    """Pack the documents with their source (`group`), sampling sort key (`place`) and word count (`size`)."""
    sort_key = struct(
        xxhash64(lit(seed), row_key()).alias("draw"), row_key().alias("key")
    )
    word_count = regexp_count(text_or_empty(), lit(f"[^{WHITE_SPACE}]+")).cast("bigint")
    return pack_documents(docs, group=struct("source"), place=sort_key, size=word_count)


def _compute_cutoffs(keyed_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute `source_size`, `target`, full `epochs` and the cutoff of any partial epoch for each `group`.

    `cut` is the cutoff's sort key, `copies` the number of rows with that key, and `wanted` the words needed from them.
    """
    range_bits = (_RANGES_PER_TASK * get_shuffle_partitions(keyed_df)).bit_length()
    # Collapse duplicate rows into one before sorting.
    keys_df = keyed_df.groupBy("group", "place").agg(
        F.sum("size").alias("size"), count("*").alias("copies")
    )
    keys_df = materialize(keys_df, "places").withColumn(
        "range", shiftright("place.draw", 64 - range_bits)
    )

    ranges_df = keys_df.groupBy("group", "range").agg(F.sum("size").alias("size"))
    offsets_df = ranges_df.select(
        "group", "range", _preceding_word_count(["group"], "range").alias("offset")
    )
    sources_df = (
        keys_df.groupBy("group")
        .agg(F.sum("size").alias("source_size"))
        .select("*", "group.source")
    )
    target_words = "bigint(round(target))"
    epoch_words = "greatest(source_size, 1)"
    budgets_df = _compute_source_targets(sources_df, config).selectExpr(
        "*",
        f"{target_words} DIV {epoch_words} AS epochs",
        f"{target_words} % {epoch_words} AS rest",
    )

    cumulative_df = keys_df.withColumn(
        "before", _preceding_word_count(["group", "range"], "place")
    )
    cumulative_df = cumulative_df.join(
        offsets_df.join(budgets_df, "group"), ["group", "range"]
    )
    boundary_df = cumulative_df.withColumn(
        "wanted", expr("rest - offset - before")
    ).filter("wanted BETWEEN 1 AND size")
    cutoffs_df = budgets_df.join(
        boundary_df.selectExpr("group", "place AS cut", "copies", "wanted"),
        "group",
        "left",
    )
    return materialize(cutoffs_df.drop("rest"), "cuts")


def _preceding_word_count(partition_cols: Sequence[str], order: str) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - col("size")


def _with_sampled_words(keyed_df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    """Join the cutoffs and add `taken`. Duplicates at a cutoff supply the remaining words in row number order."""
    joined_df = lookup_join(keyed_df, cutoffs_df, ["group"], "place")
    numbered_df = joined_df.withColumn("number", lit(0))
    if not cutoffs_df.filter("copies > 1").isEmpty():
        is_tied = expr("place <=> cut AND copies > 1")
        duplicates_df = with_duplicate_index(joined_df.filter(is_tied))
        order = [xxhash64(to_json("doc")), col("copy")]
        numbered_df = numbered_df.filter(~is_tied).unionByName(
            with_group_row_number(duplicates_df, "group", order).drop("copy")
        )
    cutoff_words = "least(size, greatest(wanted - number * size, 0))"
    partial_epoch_words = f"CASE WHEN place < cut THEN size WHEN place = cut THEN {cutoff_words} ELSE 0 END"
    return numbered_df.withColumn(
        "taken", expr(f"epochs * size + {partial_epoch_words}")
    )


def _compute_source_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `target` by water-filling: raise the words per unit weight until no new source is capped."""
    weighted_df = materialize(config.weigh(sources_df), "sources")
    weight = greatest("weight", lit(0.0))
    max_words = col("source_size") * float(config.max_epochs)
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= max_words
        corpus_size, capped_words, uncapped_weight, capped_count = weighted_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words)),
            F.sum(when(~is_capped, weight)),
            count_if(is_capped),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return weighted_df.select(
                "group",
                "source_size",
                least(weight * words_per_weight, max_words).alias("target"),
            )
        words_per_weight = (
            config.share * corpus_size - (capped_words or 0)
        ) / uncapped_weight
        prev_capped_count = capped_count
