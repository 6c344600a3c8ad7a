"""Format preference pairs as a shared prompt and two completions with loss masks, using only built-in SQL functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.llm.frames import let, with_struct_fields, with_positions
from closebell.operators.skew import join_skewed
from closebell.session import materialize

SIDES = ("chosen", "rejected")
PART_KEY = ("conv_id", "part")
UNKNOWN_ROLE = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``opening``, role, ``separator``, text, ``closing``. Loss applies only to ``trained_role``."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def header(self, turn: Column) -> Column:
        """Render the turn's opening marker, role and separator."""
        return F.concat(F.lit(self.opening), turn["role"], F.lit(self.separator))

    def body(self, turn: Column) -> Column:
        """Render the turn's text and closing marker."""
        return F.concat(turn["text"], F.lit(self.closing))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1_024,
) -> DataFrame:
    """Render both versions of each conversation from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The first ``prompt_turns`` turns, which match on role and text in both versions, become ``prompt``. The remaining
    turns become ``chosen`` and ``rejected``. ``chosen_mask`` and ``rejected_mask`` list the spans that contribute to
    the loss, as zero-based code point ranges [``start``, ``end``). ``usable`` is true if both completions have a loss
    span, so it is false if the versions are identical, one is missing, or one is a prefix of the other.

    Turn numbers are only used for ordering and need not match between versions. An output row covers at most
    ``turns_per_part`` turns per version, so a conversation does not have to fit in one task. Most conversations have
    only ``part`` 0. For longer ones, concatenating the parts in order gives the three full texts at any part size.

    Null roles default to ``unknown``, null texts are treated as empty, and null turn numbers sort first. Rows are
    deduplicated, and ties on turn number are broken by role and text. Rows with a null ``conv_id`` are dropped and
    other columns are ignored. Empty input gives empty output.
    """
    turns = _with_part(
        _select_turns(chosen, "chosen").unionByName(
            _select_turns(rejected, "rejected")
        ),
        turns_per_part,
    )
    versions = [
        F.sort_array(F.collect_set(F.when(F.col("side") == side, F.col("turn")))).alias(
            side
        )
        for side in SIDES
    ]
    parts = turns.groupBy(*PART_KEY).agg(*versions)
    parts = with_struct_fields(
        parts, F.struct(_common_prefix_length(*SIDES).alias("agreeing"))
    )

    parts = parts.join(_conversation_state(parts, template), list(PART_KEY), "left")
    parts = parts.withColumn(
        "prompt_turns",
        F.when(F.col("diverged_earlier"), 0).otherwise(F.col("agreeing")),
    )
    completions = {
        side: F.slice(side, F.col("prompt_turns") + 1, F.size(side)) for side in SIDES
    }
    return parts.select(
        "conv_id",
        "part",
        "prompt_turns",
        _render(F.slice("chosen", 1, F.col("prompt_turns")), template).alias("prompt"),
        *(_render(turns, template).alias(side) for side, turns in completions.items()),
        *(
            _loss_spans(turns, template).alias(f"{side}_mask")
            for side, turns in completions.items()
        ),
        "usable",
    )


def _select_turns(conversations: DataFrame, side: str) -> DataFrame:
    turn = F.struct(
        F.col("turn").cast("long").alias("number"),
        F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    valid_turns = conversations.filter(F.col("conv_id").isNotNull())
    return valid_turns.select("conv_id", F.lit(side).alias("side"), turn.alias("turn"))


def _with_part(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part``, splitting both versions at the same turn ranks. Versions that fit in one part skip ranking."""
    keys = ["conv_id", "side"]
    oversized = materialize(
        turns.groupBy(*keys).count().filter(F.col("count") > turns_per_part)
    )
    if oversized.isEmpty():
        return turns.withColumn("part", F.lit(0))
    ranked = with_positions(
        join_skewed(turns, oversized, keys, "left_semi").distinct(), keys, ["turn"]
    )
    chunked = ranked.select(
        *turns.columns, F.expr(f"int(position div {turns_per_part}) as part")
    )
    return (
        join_skewed(turns, oversized, keys, "left_anti")
        .withColumn("part", F.lit(0))
        .unionByName(chunked)
    )


def _common_prefix_length(left: str, right: str) -> Column:
    """Return the length of the longest common prefix of two arrays of turns."""
    mismatches = F.zip_with(
        left,
        right,
        lambda a, b: ~(a["role"].eqNullSafe(b["role"]) & (a["text"] == b["text"])),
    )
    return (F.array_position(F.array_append(mismatches, True), True) - 1).cast("int")


def _conversation_state(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute ``diverged_earlier`` and ``usable`` across each conversation's parts, dropping the text first."""
    flags = parts.select(
        *PART_KEY,
        (F.col("agreeing") < F.greatest(*map(F.size, SIDES))).alias("diverges"),
        "agreeing",
        *(
            F.transform(side, lambda turn: turn["role"] == template.trained_role).alias(
                side
            )
            for side in SIDES
        ),
    )
    window = Window.partitionBy("conv_id")
    preceding_window = window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    flags = flags.withColumn(
        "diverged_earlier",
        F.coalesce(F.bool_or("diverges").over(preceding_window), F.lit(False)),
    )
    prompt_turns = F.when(F.col("diverged_earlier"), 0).otherwise(F.col("agreeing"))
    chosen_has_loss, rejected_has_loss = (
        F.bool_or(
            F.array_contains(F.slice(side, prompt_turns + 1, F.size(side)), True)
        ).over(window)
        for side in SIDES
    )
    return flags.select(
        *PART_KEY,
        "diverged_earlier",
        (chosen_has_loss & rejected_has_loss).alias("usable"),
    )


def _render(turns: Column, template: ChatTemplate) -> Column:
    return F.array_join(
        F.transform(
            turns, lambda turn: F.concat(template.header(turn), template.body(turn))
        ),
        "",
    )


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    """Return the trained role's body spans. Offsets come from lengths, so markers inside a text cannot shift them."""

    def merge_turn(acc: Column, turn: Column) -> Column:
        def update_acc(span: Column) -> Column:
            is_trained_role = turn["role"] == template.trained_role
            spans = F.when(
                is_trained_role, F.array_append(acc["spans"], span)
            ).otherwise(acc["spans"])
            return F.struct(span["end"].alias("length"), spans.alias("spans"))

        start = acc["length"] + F.length(template.header(turn))
        return let(
            F.struct(
                start.alias("start"),
                (start + F.length(template.body(turn))).alias("end"),
            ),
            update_acc,
        )

    initial = F.struct(
        F.lit(0).alias("length"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
    )
    return F.aggregate(turns, initial, merge_turn)["spans"]
