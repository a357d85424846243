"""Convert conversations to supervised training examples using prefix-target expansion.

Each assistant turn produces one example: the preceding turns are the context, and the loss mask covers only that
turn's text.
"""

from __future__ import annotations

import operator
import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.common import to_column
from tillhouse.llm.expressions import let, or_empty, prefix_scan
from tillhouse.operators.sizing import shuffle_partitions

_ESCAPE = "\\"
_EXAMPLES_PER_BLOCK = 16


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that formats a turn as `opening`, role, `separator`, text, `closing`.

    Backslashes and the three markers are escaped as \0, \1, \2 and \3 inside roles and texts. Every marker in the
    output is therefore a real delimiter, so message content cannot inject another turn.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        markers = self._reserved[1:]
        if len(set(markers)) < 3 or any(
            not marker or marker[0].isdigit() or _ESCAPE in marker for marker in markers
        ):
            raise ValueError(
                "markers must differ, hold no backslash, and start with something other than a digit"
            )
        for left, right in product(markers, repeat=2):
            if (left != right and left in right) or any(
                right.startswith(left[i:]) for i in range(1, len(left))
            ):
                raise ValueError(f"the markers {left!r} and {right!r} can overlap")

    @property
    def _reserved(self) -> tuple[str, ...]:
        return _ESCAPE, self.opening, self.separator, self.closing

    def escape(self, text: Column) -> Column:
        for code, reserved in enumerate(self._reserved):
            text = F.replace(text, F.lit(reserved), F.lit(f"{_ESCAPE}{code}"))
        return text

    def unescape(self, text: Column) -> Column:
        for code, reserved in reversed(list(enumerate(self._reserved))):
            text = F.replace(text, F.lit(f"{_ESCAPE}{code}"), F.lit(reserved))
        return text

    def parse(self, formatted: Column | str) -> Column:
        """Parse formatted text back into its original turns, as array<struct<role, text>>."""
        opening, separator, closing = map(re.escape, self._reserved[1:])
        turn_pattern = F.lit(f"(?s){opening}(.*?){separator}(.*?){closing}")
        roles, texts = (
            F.regexp_extract_all(to_column(formatted), turn_pattern, group)
            for group in (1, 2)
        )
        turns = F.zip_with(
            roles,
            texts,
            lambda role, text: F.struct(self.unescape(role), self.unescape(text)),
        )
        return turns.cast("array<struct<role string, text string>>")

    def trainable_text(self) -> Column:
        """Return the unescaped text covered by the loss mask of an `expand_conversations` row."""
        return self.unescape(
            F.expr("substring(text, loss_start + 1, loss_end - loss_start)")
        )


def expand_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    keep_tails: bool = False,
    long_turns: int = 512,
) -> DataFrame:
    """Build one training example per `target_role` turn from rows of conv_id, turn, role and text.

    Each example has conv_id, n_turns, text, the loss mask as code point offsets loss_start and loss_end (0-based,
    end exclusive), and is_complete, which is true if it contains the whole conversation. With `keep_tails`, a
    conversation that does not end on a target turn gets a final example with an empty mask, so no turn is dropped.

    Rows are ordered by turn with nulls last, then by role and text; duplicate rows are separate turns. A null role
    or text is treated as empty, rows with a null conv_id form one conversation, and other columns are ignored.

    Each conversation must fit in one row, since its last example can contain all of it. Total output size is
    quadratic in conversation length, so conversations with more than `long_turns` turns are repartitioned across
    tasks before expansion and flagged is_long. All others stay partitioned by conv_id.
    """
    transcripts = _format_transcripts(turns, template, target_role, keep_tails)
    is_long = F.col("n_rows") > long_turns
    # Each block shuffles its own copy of a transcript prefix, so cap the number of blocks at the number of tasks.
    n_tasks = shuffle_partitions(turns.sparkSession)
    block_size = F.greatest(
        F.ceil(F.size("targets") / n_tasks).cast("int"), F.lit(_EXAMPLES_PER_BLOCK)
    )
    block_starts = F.sequence(
        F.lit(1), F.greatest(F.size("targets"), F.lit(1)), block_size
    )
    blocks = (
        transcripts.filter(is_long)
        .select("*", F.posexplode(block_starts).alias("block", "first"))
        .withColumn("targets", F.slice("targets", F.col("first"), block_size))
        .withColumn("transcript", F.left("transcript", F.array_max("targets.length")))
        .repartitionById(
            n_tasks,
            F.pmod(
                F.xxhash64("conv_id") % n_tasks + F.col("block"), F.lit(n_tasks)
            ).cast("int"),
        )
        .drop("block", "first")
    )
    short_df = transcripts.filter(~is_long).withColumn("is_long", F.lit(False))
    examples = short_df.unionByName(blocks.withColumn("is_long", F.lit(True))).select(
        "*", F.inline_outer("targets")
    )
    return examples.filter("n_turns IS NOT NULL").select(
        "conv_id",
        "n_turns",
        F.left("transcript", "length").alias("text"),
        "loss_start",
        "loss_end",
        (F.col("n_turns") == F.col("n_rows")).alias("is_complete"),
        "is_long",
    )


def _format_transcripts(
    turns: DataFrame, template: ChatTemplate, target_role: str, keep_tails: bool
) -> DataFrame:
    """Format each conversation once and compute the prefix length and loss mask of each of its examples."""
    row = F.struct(
        F.col("turn").isNull(),
        "turn",
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
    )
    grouped = turns.groupBy("conv_id").agg(
        F.count("*").alias("n_rows"), F.collect_list(row).alias("rows")
    )

    def render_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(template.opening),
            template.escape(turn["role"]),
            F.lit(template.separator),
        )
        return let(
            template.escape(turn["text"]),
            lambda body: F.struct(
                F.concat(header, body, F.lit(template.closing)).alias("text"),
                F.when(turn["role"] == target_role, F.length(body)).alias("trainable"),
            ),
        )

    def build_target(prefix_length: Column, index: Column) -> Column:
        trainable_length = F.col("rendered")[index]["trainable"]
        loss_end = prefix_length - len(template.closing)
        return F.when(
            trainable_length.isNotNull()
            | (F.lit(keep_tails) & (index + 1 == F.col("n_rows"))),
            F.struct(
                (index + 1).alias("n_turns"),
                prefix_length.alias("length"),
                (loss_end - F.coalesce(trainable_length, F.lit(0))).alias("loss_start"),
                loss_end.alias("loss_end"),
            ),
        )

    prefix_lengths = prefix_scan(
        F.transform("rendered", lambda turn: F.length(turn["text"])), operator.add
    )
    return grouped.withColumn(
        "rendered", F.transform(F.sort_array("rows"), render_turn)
    ).select(
        "conv_id",
        "n_rows",
        F.array_join("rendered.text", "").alias("transcript"),
        F.array_compact(F.transform(prefix_lengths, build_target)).alias("targets"),
    )
