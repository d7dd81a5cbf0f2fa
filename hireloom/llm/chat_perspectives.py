"""Render multi-speaker conversations as chat training examples, once per participant.

In each participant's perspective, their turns take the assistant role and count toward the loss.
Other speakers become named users and system turns keep their role; both are masked from the loss.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    length,
    lit,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    url_encode,
    when,
    xxhash64,
    zip_with,
)

from hireloom.llm.arrays import lengths_to_offsets, split_text_batches
from hireloom.llm.expressions import running_totals
from hireloom.llm.tokenization import Vocabulary
from hireloom.operators.ordered import OrderedGroups, sum_before
from hireloom.operators.skew import skew_join
from hireloom.runtime import ship_package, stage

SYSTEM, UNKNOWN = "system", "unknown"
_MAX_POSITION = (1 << 63) - 1
# Per-turn overhead added to the speaker and text lengths, so a part of empty turns is also bounded.
_TURN_OVERHEAD_CHARACTERS = 32
_RENDERED_COLUMNS = ["conv_id", "perspective", "part", "n_turns", "text", "loss_spans"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `opening`, role, newline, text, `closing`, newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Escape markers in `text` by inserting a space, so it cannot end its turn or inject another."""
        for marker in self.opening, self.closing:
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def rotate_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_characters: int = 1 << 17,
) -> DataFrame:
    """Render each conversation in `turns` (`conv_id`, `turn`, `speaker`, `text`) once per participant.

    Output rows have `conv_id`, `perspective` (the participant), `part`, `n_turns`, the rendered
    `text` and `loss_spans`: the zero-based, half-open character ranges of the participant's texts
    and their closing markers. Conversations are split at turn boundaries into parts of about
    `part_characters`, so a long one is never collected into a single row. Each part is a
    self-contained example: it starts with the conversation's leading system turns and is rendered
    for each participant who speaks in it. Every other turn belongs to exactly one part. An oversized
    turn is not split, and stays in the same part as the system turns that follow it.

    Null text is treated as empty, and a null speaker becomes the participant `unknown`. Names with
    whitespace are URL-encoded. Identical numbered rows are deduplicated. Unnumbered turns are all kept
    and sort last, and ties on turn number are broken by a content hash. Rows with a null `conv_id` and
    system-only conversations produce no output. Other columns are ignored.
    """
    turns_df = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(col("turn").cast("bigint"), lit(_MAX_POSITION)).alias("place"),
        coalesce(col(speaker), lit(UNKNOWN)).alias("speaker"),
        coalesce("text", lit("")).alias("text"),
    )
    parts_df = stage(_split_conversations(turns_df, part_characters))
    system_prompts_df = parts_df.filter("part < 0").selectExpr(
        "conv_id", "turns AS opening"
    )
    perspectives_df = skew_join(
        parts_df.filter("part >= 0"), system_prompts_df, ["conv_id"], ["part"], "left"
    ).select(
        "conv_id",
        "part",
        concat(coalesce("opening", array()), "turns").alias("turns"),
        explode(array_except("turns.speaker", lit([SYSTEM]))).alias("perspective"),
    )
    formatted_df = perspectives_df.withColumn(
        "turns", transform("turns", lambda turn: _format_turn(turn, template))
    )
    texts = transform(
        "turns", lambda turn: concat(turn["head"], turn["body"], lit("\n"))
    )

    def get_loss_span(turn: Column, end: Column) -> Column:
        start = end - 1 - length(turn["body"])
        return when(turn["own"], struct(start.alias("start"), (end - 1).alias("end")))

    spans = zip_with(
        "turns",
        running_totals(transform(texts, lambda text: length(text))),
        get_loss_span,
    )
    return formatted_df.withColumns(
        {
            "n_turns": size("turns"),
            "text": array_join(texts, ""),
            "loss_spans": array_compact(spans),
        }
    ).select(*_RENDERED_COLUMNS)


def with_token_masks(rendered_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add token `ids` and a `loss_mask` of the same length to the output of `rotate_perspectives`.

    The text is tokenized segment by segment, so no token crosses a span boundary.
    """
    ship_package(rendered_df.sparkSession)
    broadcast_vocab = rendered_df.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_text_batches(batches):
            rows = list(
                map(
                    _split_at_spans,
                    chunk["text"].to_pylist(),
                    chunk["loss_spans"].to_pylist(),
                )
            )
            ids, offsets = broadcast_vocab.value.encode(
                pa.array([segment for row in rows for segment in row])
            )
            mask = np.repeat(
                [i % 2 == 1 for row in rows for i in range(len(row))], np.diff(offsets)
            )
            row_offsets = offsets[lengths_to_offsets([len(row) for row in rows])]
            chunk = chunk.append_column(
                "ids", pa.ListArray.from_arrays(row_offsets, ids.astype(np.int32))
            )
            yield chunk.append_column(
                "loss_mask", pa.ListArray.from_arrays(row_offsets, mask)
            )

    rendered_df = rendered_df.select(*_RENDERED_COLUMNS)
    return rendered_df.mapInArrow(
        encode,
        f"{rendered_df.schema.toDDL()}, ids array<int>, loss_mask array<boolean>",
    )


def _split_conversations(turns_df: DataFrame, part_characters: int) -> DataFrame:
    """Split each conversation into parts and collect the ordered `turns` of each `part`.

    Turns are assigned by their end offset. System turns have zero weight, so leading ones get part -1.
    """
    turns_df = turns_df.withColumn("tie", xxhash64("speaker", "text"))
    order_cols = ["place", "tie", "copy"]
    n_copies = when(col("place") == _MAX_POSITION, col("count")).otherwise(1)
    deduplicated_df = (
        turns_df.groupBy(*turns_df.columns)
        .count()
        .withColumn("copy", explode(sequence(lit(1), n_copies)))
    )
    weight = when(col("speaker") == SYSTEM, 0).otherwise(
        length("speaker") + length("text") + _TURN_OVERHEAD_CHARACTERS
    )
    ordered_groups = OrderedGroups(
        turns_df.withColumn("copy", lit(1)), ["conv_id"], order_cols
    )
    offsets_df = ordered_groups.annotate(deduplicated_df, before=sum_before(weight))
    return offsets_df.groupBy(
        "conv_id", floor((col("before") + weight - 1) / part_characters).alias("part")
    ).agg(
        sort_array(collect_list(struct(*order_cols, "speaker", "text"))).alias("turns")
    )


def _format_turn(turn: Column, template: ChatTemplate) -> Column:
    is_assistant = turn["speaker"] == col("perspective")
    name = turn["speaker"]
    # Names containing `%` or `+` are also encoded, so distinct speakers cannot collide.
    name = template.defused(
        when(template.defused(name).rlike(r"(?U)[\s%+]"), url_encode(name)).otherwise(
            name
        )
    )
    role = when(is_assistant, "assistant").when(turn["speaker"] == SYSTEM, SYSTEM)
    header = concat(
        lit(template.opening),
        role.otherwise(concat(lit("user name="), name)),
        lit("\n"),
    )
    body = concat(template.defused(turn["text"]), lit(template.closing))
    return struct(is_assistant.alias("own"), header.alias("head"), body.alias("body"))


def _split_at_spans(text: str, spans: list[dict]) -> list[str]:
    """Split `text` at the span boundaries; the odd-indexed segments are the spans."""
    boundaries = [
        boundary for span in spans for boundary in (span["start"], span["end"])
    ]
    return [
        text[start:end]
        for start, end in zip([0, *boundaries], [*boundaries, len(text)])
    ]
