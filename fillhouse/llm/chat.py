"""Build preference pairs for training: a shared prompt plus chosen and rejected completions with loss masks."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    expr,
    isnull,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fillhouse.llm.arrays import let, prefix_scan

_SIDES = ("chosen", "rejected")
_PART_KEY = ["conversation", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as `opening`, role, `after_role`, text, `closing` and `separator`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def render(self, turns: Column) -> Column:
        return array_join(transform(turns, self._turn), "")

    def loss_mask(self, turns: Column) -> Column:
        """Return the rendered spans to train on: the text and closing marker of each turn from `trained_roles`."""

        def build_spans(offsets: Column) -> Column:
            def build_span(turn: Column, index: Column) -> Column:
                start = (
                    offsets[index]
                    + length(turn["role"])
                    + len(self.opening + self.after_role)
                )
                end = offsets[index + 1] - len(self.separator)
                return when(
                    turn["role"].isin(*self.trained_roles),
                    struct(start.alias("start"), end.alias("end")),
                )

            return array_compact(transform(turns, build_span))

        return let(
            prefix_scan(transform(turns, lambda turn: length(self._turn(turn)))),
            build_spans,
        )

    def is_forged(self, turn: Column) -> Column:
        """Check whether a turn's text contains a template marker, which a model would misread as a turn boundary."""
        markers = lit(
            [marker for marker in (self.opening, self.closing) if marker.strip()]
        ).cast("array<string>")
        return exists(markers, lambda marker: turn["text"].contains(marker))

    def _turn(self, turn: Column) -> Column:
        header = lit(self.opening), turn["role"], lit(self.after_role)
        return concat(*header, turn["text"], lit(self.closing + self.separator))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 4096,
) -> DataFrame:
    """Build preference pairs from two DataFrames of turns (`conv_id`, `turn`, `role`, `text`), matched on `conv_id`.

    The longest common prefix of turns, compared by role and text, is rendered once as `prompt` and has `prompt_turns`
    turns. The remaining turns form `chosen` and `rejected`. Their masks list the training spans (`start`, `end`) as
    code point offsets into the completion, end exclusive. A row is `usable` if both masks are non-empty and no text
    contains a template marker.

    To bound the turns collected by one task, conversations are split into a new row every `turns_per_part` turn
    numbers. Concatenating the rows in `part` order restores the conversation. Both sides must use the same turn
    numbering for conversations that are split.

    Null text becomes an empty string and a null role becomes "unknown". Turns are sorted by number (nulls first), then
    by role and text. Duplicate rows are dropped. A turn with a null id is treated as its own conversation. A missing
    side has an empty completion, and identical sides both do. Other columns are ignored. Empty input returns no rows.
    """

    def normalise_turns(df: DataFrame, side: str) -> DataFrame:
        message_cols = coalesce("role", lit("unknown")).alias("role"), coalesce(
            "text", lit("")
        ).alias("text")
        surrogate_key = when(
            isnull("conv_id"), xxhash64(col("turn").cast("long"), *message_cols)
        ).alias("stray")
        return df.select(
            struct("conv_id", surrogate_key).alias("conversation"),
            expr(f"greatest(turn, 0) div {turns_per_part}").alias("part"),
            lit(side).alias("side"),
            col("turn").cast("long"),
            struct(*message_cols).alias("said"),
        )

    turns = normalise_turns(chosen, "chosen").union(
        normalise_turns(rejected, "rejected")
    )
    multipart_conversations = turns.filter("part > 0").select("conversation").distinct()
    hashed_turns = turns.withColumn("said", xxhash64("said")).join(
        multipart_conversations, "conversation"
    )
    first_divergent_part = F.min(expr("if(chosen != rejected, part, null)")).over(
        Window.partitionBy("conversation")
    )
    divergences = _collect_turns(hashed_turns).select(
        *_PART_KEY, first_divergent_part.alias("fork")
    )

    turn_matches = array_append(zip_with(*_SIDES, lambda a, b: a.eqNullSafe(b)), False)
    prefix_len = when(col("part") > col("fork"), 0).otherwise(
        array_position(turn_matches, False) - 1
    )
    parts = (
        _collect_turns(turns)
        .join(divergences, _PART_KEY, "left")
        .withColumn("prompt_turns", prefix_len.cast("int"))
    )
    pairs = parts.select(
        "conversation.conv_id",
        "part",
        "prompt_turns",
        F.slice("chosen", 1, col("prompt_turns")).alias("prompt"),
        *(
            F.slice(side, col("prompt_turns") + 1, size(side)).alias(side)
            for side in _SIDES
        ),
        exists(concat(*_SIDES), template.is_forged).alias("forged"),
    )
    rendered = pairs.withColumns(
        {name: template.render(pairs[name]) for name in ("prompt", *_SIDES)}
        | {f"{side}_mask": template.loss_mask(pairs[side]) for side in _SIDES}
    )
    is_usable = expr("size(chosen_mask) > 0 and size(rejected_mask) > 0 and not forged")
    return rendered.withColumn("usable", is_usable).drop("forged")


def _collect_turns(turns: DataFrame) -> DataFrame:
    """Collect each side's messages (`said`) into an ordered array per conversation part."""
    numbered_turn = struct("turn", "said")
    aggs = (
        sort_array(collect_set(when(col("side") == s, numbered_turn)))["said"].alias(s)
        for s in _SIDES
    )
    return turns.groupBy(_PART_KEY).agg(*aggs)
