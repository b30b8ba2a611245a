"""Format pairs of a chosen and a rejected conversation for preference training, with built-in expressions only."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    least,
    length,
    lit,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from txnrisk.llm.documents import with_group_row_number
from txnrisk.operators.skew import lookup_join
from txnrisk.runtime import materialize

SIDES = ("chosen", "rejected")

# A pair takes one row for every so many distinct turns, so that no task gathers an endless conversation.
MAX_TURNS_PER_ROW = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is `start`, its role, a line break, its text, `end` and a line break. The default is ChatML."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"

    def header(self, turn: Column) -> Column:
        """What comes before a turn's text."""
        return concat(lit(self.start), self._defused(turn["role"]), lit("\n"))

    def body(self, turn: Column) -> Column:
        """A turn's text with its end marker, which is what a model learns to write."""
        return concat(self._defused(turn["text"]), lit(self.end))

    def render(self, turns: Column) -> Column:
        """An array of turns as one text."""
        rendered = transform(
            turns, lambda turn: concat(self.header(turn), self.body(turn), lit("\n"))
        )
        return array_join(rendered, "")

    def mask(self, turns: Column) -> Column:
        """The spans of `render(turns)` that carry loss, in code points: the bodies of the trained role's turns."""

        def advance(state: Column, turn: Column) -> Column:
            start = state["offset"] + length(self.header(turn))
            end = start + length(self.body(turn))
            extended = array_append(
                state["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["role"] == self.trained_role, extended).otherwise(
                state["spans"]
            )
            return struct((end + 1).alias("offset"), spans.alias("spans"))

        no_spans = array().cast("array<struct<start: int, end: int>>")
        return aggregate(
            turns, struct(lit(0).alias("offset"), no_spans.alias("spans")), advance
        )["spans"]

    def _defused(self, text: Column) -> Column:
        """A marker within a text gets a space after its first character, so that it cannot forge a turn."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
        return text


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = MAX_TURNS_PER_ROW,
) -> DataFrame:
    """Render the turns that both conversations of a pair begin with as `prompt`, and the rest as two completions.

    Both tables have `conv_id`, which pairs them, a whole number `turn`, `role` and `text`; other columns are ignored.
    The result has `conv_id`, `part`, `n_prompt_turns`, `prompt`, `chosen`, `chosen_mask`, `rejected`, `rejected_mask`
    and `trainable`, which says that both masks cover something. A pair of up to `turns_per_row` distinct turns is one
    row with `part` 0. A longer one continues in further parts, whose texts are to be joined in order.

    Equal conversations have empty completions, and one without a partner has an empty prompt. A null text is empty,
    a null role is 'unknown' and a null turn comes first. Repeated rows count once. Different rows with one turn
    number are ordered by role and text, and belong to the prompt only if both sides have all of them.
    """
    pairs = _chunk_turns(
        _select_turns(chosen, "chosen").union(_select_turns(rejected, "rejected")),
        turns_per_row,
    )

    def is_shared(turn: Column) -> Column:
        return col("fork").isNull() | (turn["turn"] < col("fork"))

    split = pairs.select(
        "pair.conv_id",
        "part",
        F.filter("chosen", is_shared).alias("shared"),
        *[F.filter(side, lambda turn: ~is_shared(turn)).alias(side) for side in SIDES],
    )
    rendered = split.select(
        "conv_id",
        "part",
        size("shared").alias("n_prompt_turns"),
        template.render(col("shared")).alias("prompt"),
        template.render(col("chosen")).alias("chosen"),
        template.mask(col("chosen")).alias("chosen_mask"),
        template.render(col("rejected")).alias("rejected"),
        template.mask(col("rejected")).alias("rejected_mask"),
    )
    return rendered.withColumn(
        "trainable", (size("chosen_mask") > 0) & (size("rejected_mask") > 0)
    )


def _select_turns(conversations: DataFrame, side: str) -> DataFrame:
    turn = struct(
        coalesce(col("turn").cast("bigint"), lit(-(2**63))).alias("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    return conversations.select(
        struct("conv_id").alias("pair"), lit(side).alias("side"), turn.alias("turn")
    )


def _chunk_turns(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Per `pair` and `part` both sides' turns in order, and the `fork`: the pair's first turn number that differs."""
    long_pairs = materialize(
        turns.groupBy("pair").count().filter(f"count > {turns_per_row}").select("pair"),
        "long",
    )
    of_short_pairs = lookup_join(turns, long_pairs, ["pair"], "turn", "left_anti")
    whole = _aggregate_turns(of_short_pairs.withColumn("part", lit(0).cast("bigint")))
    if long_pairs.isEmpty():
        return whole

    # A turn that both sides have gets one number, and so lies in the same part for both.
    of_long_pairs = lookup_join(turns, long_pairs, ["pair"], "turn", "left_semi")
    distinct = of_long_pairs.groupBy("pair", "turn").agg(
        collect_set("side").alias("sides")
    )
    dealt = with_group_row_number(distinct, "pair", [col("turn")]).selectExpr(
        "pair", "turn", "explode(sides) AS side", f"number DIV {turns_per_row} AS part"
    )
    parts = materialize(_aggregate_turns(dealt), "parts")
    forks = materialize(parts.groupBy("pair").agg(F.min("fork").alias("fork")), "forks")
    return whole.unionByName(lookup_join(parts.drop("fork"), forks, ["pair"], "part"))


def _aggregate_turns(turns: DataFrame) -> DataFrame:
    def difference(one: Column, other: Column) -> Column:
        return when(~one.eqNullSafe(other), least(one["turn"], other["turn"]))

    sides = [
        sort_array(collect_set(when(col("side") == side, col("turn")))).alias(side)
        for side in SIDES
    ]
    return (
        turns.groupBy("pair", "part")
        .agg(*sides)
        .withColumn("fork", array_min(zip_with(*SIDES, difference)))
    )
