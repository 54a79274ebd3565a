"""Convert conversations into training examples, one from each participant's point of view.

Every speaker in a dialogue provides useful training data. Each participant therefore gets a
rendering in which they are the assistant, everyone else is a named user, and the loss mask covers
only their turns. Only built-in Spark expressions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from tierwise.llm.documents import text_column
from tierwise.operators.joins import splittable_join, with_group_totals
from tierwise.operators.ranking import with_preceding_sums
from tierwise.sources.scratch import materialize

PART_TURNS = 8192
PART_BYTES = 8 << 20
SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

_ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``start``, header line, text, ``end`` and newline. Defaults to ChatML."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system_header: str = "system"
    assistant_header: str = "assistant"
    user_header: str = "user name="

    def lines(self, turns: Column, assistant: Column) -> Column:
        """Return each turn's ``header`` and ``body``, with ``own`` flagging assistant turns."""
        return transform(
            turns,
            lambda turn: struct(
                self.header(turn["speaker"], assistant).alias("header"),
                concat(self.defused(turn["text"]), lit(self.end)).alias("body"),
                (turn["speaker"] == assistant).alias("own"),
            ),
        )

    def header(self, speaker: Column, assistant: Column) -> Column:
        name = regexp_replace(self.defused(speaker), r"\s+", "_")
        role = (
            when(speaker == assistant, self.assistant_header)
            .when(speaker == SYSTEM, self.system_header)
            .otherwise(concat(lit(self.user_header), name))
        )
        return concat(lit(self.start), role, lit("\n"))

    def defused(self, text: Column) -> Column:
        """Escape start and end markers with a zero-width space to prevent turn injection."""
        for marker in (self.start, self.end):
            text = replace(
                text, lit(marker), lit(marker[0] + _ZERO_WIDTH_SPACE + marker[1:])
            )
        return text


def render_per_speaker(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = PART_TURNS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render each full conversation once per participant, from conv_id, turn, speaker and text.

    Output rows have ``conv_id``, the ``speaker`` acting as assistant, ``n_turns``, the rendered
    ``text``, the loss ``mask``, and ``n_masked``, the number of characters it covers. The mask is a
    list of zero-based, half-open character spans, each covering one of the speaker's messages and
    its end marker. Every speaker except ``system`` is a participant; a conversation with no
    participants is rendered once with a null speaker.

    Conversations over ``part_turns`` turns or ``part_bytes`` of text are never loaded whole by one
    task. They render identically, but are split at turn boundaries into ``n_parts`` rows with a
    zero-based ``part`` index. Spans are relative to the full text, in which each part starts at
    ``offset``, so the texts and masks can simply be concatenated. A single turn is never split.

    Null text is treated as empty, a null speaker becomes ``unknown``, and null ids form one
    conversation. Turns are ordered by number, nulls last, then by speaker and text. Duplicate rows
    are dropped. Empty input gives empty output, and other columns are ignored.
    """
    message = struct(
        col("turn").isNull().alias("unnumbered"),
        col("turn").cast("long").alias("turn"),
        coalesce(text_column(speaker_col), lit(UNKNOWN_SPEAKER)).alias("speaker"),
        coalesce(text_column(), lit("")).alias("text"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    messages = turns.select(
        struct("conv_id").alias("conversation"), message.alias("said")
    )
    is_oversized = (count("*") > part_turns) | (
        F.sum(octet_length("said.text")) > part_bytes
    )
    oversized = materialize(
        messages.groupBy("conversation").agg(is_oversized.alias("long")).where("long")
    )
    views = _build_conversation_views(
        splittable_join(messages, oversized, "conversation", "left_anti")
    )
    if not oversized.isEmpty():
        messages_to_split = splittable_join(
            messages, oversized, "conversation", "left_semi"
        )
        parts = _split_into_parts(messages_to_split.distinct(), part_turns, part_bytes)
        views = views.unionByName(_build_part_views(parts, template))

    n_masked = aggregate(
        "mask", _long_literal(0), lambda acc, span: acc + span["stop"] - span["start"]
    )
    return (
        views.withColumn("lines", template.lines(col("turns"), col("speaker")))
        .select(
            "conversation.conv_id",
            "speaker",
            "part",
            "n_parts",
            "offset",
            F.size("lines").alias("n_turns"),
            _render_text(col("lines")).alias("text"),
            _build_loss_mask(col("lines"), col("offset")).alias("mask"),
        )
        .withColumn("n_masked", n_masked)
    )


def _build_conversation_views(messages: DataFrame) -> DataFrame:
    """Return one row per conversation and ``speaker``, with all of the conversation's ``turns``."""
    return (
        messages.groupBy("conversation")
        .agg(_collect_sorted_turns())
        .withColumn("speaker", explode_outer(_participants()))
        .withColumns(
            {
                "part": _long_literal(0),
                "n_parts": _long_literal(1),
                "offset": _long_literal(0),
            }
        )
    )


def _split_into_parts(
    messages: DataFrame, part_turns: int, part_bytes: int
) -> DataFrame:
    """Split conversations into size-bounded parts of consecutive ``turns``, ordered by ``cut``."""
    size = octet_length("said.text")
    with_offsets = with_preceding_sums(
        messages, ["conversation"], ["said"], number=lit(1), size=size
    )
    part_key = expr(f"number div {part_turns} + size div {part_bytes}").alias("cut")
    return materialize(
        with_offsets.groupBy("conversation", part_key).agg(_collect_sorted_turns())
    )


def _build_part_views(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return one row per part and conversation ``speaker``, with its offset in their rendering."""
    speakers = parts.select(
        "conversation", explode(_participants()).alias("speaker")
    ).distinct()
    length = F.length(_render_text(template.lines(col("turns"), col("speaker"))))
    part_lengths = splittable_join(parts, speakers, "conversation", "left").select(
        struct("conversation", "speaker").alias("view"), "cut", length.alias("length")
    )
    increments = {"part": lit(1), "offset": col("length")}
    with_offsets = with_preceding_sums(
        materialize(part_lengths), ["view"], ["cut"], **increments
    )
    with_counts = with_group_totals(with_offsets, ["view"], count("*").alias("n_parts"))
    positions = with_counts.select("view.*", "cut", "part", "n_parts", "offset")
    return splittable_join(positions, parts, ["conversation", "cut"]).drop("cut")


def _collect_sorted_turns() -> Column:
    return sort_array(collect_set("said")).alias("turns")


def _participants() -> Column:
    return array_remove(array_distinct("turns.speaker"), SYSTEM)


def _render_text(lines: Column) -> Column:
    rendered = transform(
        lines, lambda line: concat(line["header"], line["body"], lit("\n"))
    )
    return array_join(rendered, "")


def _build_loss_mask(lines: Column, offset: Column) -> Column:
    def accumulate_spans(acc: Column, line: Column) -> Column:
        start = acc["length"] + F.length(line["header"])
        stop = start + F.length(line["body"])
        span = struct(start.alias("start"), stop.alias("stop"))
        spans = when(line["own"], array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct((stop + 1).alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: long, stop: long>>")
    initial = struct(offset.alias("length"), empty_spans.alias("spans"))
    return aggregate(lines, initial, accumulate_spans, lambda acc: acc["spans"])


def _long_literal(value: int) -> Column:
    return lit(value).cast("long")
