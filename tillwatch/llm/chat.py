"""Chat formatting with round-trip validation: rendered turns are parsed back and escaped until they match the input.

The grammar is ``conversation = { START role "\\n" text END "\\n" }``, where neither role nor text contains a
control string. Each turn uses the lowest escape level that round-trips, so ordinary turns are left
unchanged. Implemented entirely with Spark SQL expressions.
"""

import re
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURNS_PER_PART = 1_024


class EscapeLevel(IntEnum):
    """How much of a turn is escaped as numeric entities such as ``&#60;``. The highest level always round-trips."""

    NONE = 0
    CONTROLS = 1
    CONTROLS_AND_ENTITIES = 2


def _to_numeric_entity(character: str) -> str:
    return f"&#{ord(character)};"


def _replace_each(text: Column, replacements: list[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, F.lit(pair[0]), F.lit(pair[1])),
        replacements,
        text,
    )


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that delimit a turn, plus reserved strings that must not appear unescaped in text."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        disallowed = set("&#;0123456789\n").union(
            *(control[1:] for control in self.controls)
        )
        has_prefix_conflict = sum(
            a.startswith(b) for a in self.controls for b in self.controls
        ) > len(self.controls)
        if (
            has_prefix_conflict
            or first_chars & disallowed
            or any(set(control) & set("&\n") for control in self.controls)
        ):
            raise ValueError(
                "Control strings must differ, hold no '&' or line feed, and open with a sign of their own"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All strings that a tokenizer would treat as special tokens."""
        return (self.start, self.end, *self.reserved)

    def render(self, role: Column, text: Column, escape_level: EscapeLevel) -> Column:
        """Render a single turn, including its delimiters, at the given escape level."""
        replacements = []
        if escape_level >= EscapeLevel.CONTROLS_AND_ENTITIES:
            replacements.append(("&#", _to_numeric_entity("&") + "#"))
        if escape_level >= EscapeLevel.CONTROLS:
            replacements += [
                (control, _to_numeric_entity(control[0]) + control[1:])
                for control in self.controls
            ]
            role = _replace_each(
                role, [*replacements, ("\n", _to_numeric_entity("\n"))]
            )
        return F.concat(
            F.lit(self.start),
            role,
            F.lit("\n"),
            _replace_each(text, replacements),
            F.lit(self.end + "\n"),
        )

    def unescape(self, text: Column) -> Column:
        """Restore an escaped role or text to its original value."""
        characters = [*sorted({control[0] for control in self.controls}), "\n", "&"]
        return _replace_each(
            text,
            [(_to_numeric_entity(character), character) for character in characters],
        )

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text into an array of ``role`` and ``text`` structs. Any control string ends a turn."""
        end_pattern = "|".join(map(re.escape, (self.end, *self.reserved)))

        def split_fields(block: Column) -> Column:
            return F.split(F.split(block, end_pattern, 2)[0], "\n", 2)

        def build_turn(fields: Column) -> Column:
            return F.struct(
                self.unescape(fields[0]).alias("role"),
                self.unescape(F.get(fields, 1)).alias("text"),
            )

        blocks = F.filter(
            F.split(formatted, re.escape(self.start)), lambda _, index: index > 0
        )
        return F.transform(F.transform(blocks, split_fields), build_turn)

    def loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract, unescape and concatenate the text covered by ``loss_spans``."""

        def extract_spans(data: Column) -> Column:
            segments = F.transform(
                loss_spans,
                lambda span: data.substr(span.byte_start + 1, span.byte_length),
            )
            return F.array_join(
                F.transform(
                    segments, lambda segment: self.unescape(segment.cast("string"))
                ),
                "",
            )

        # Bind the text as a lambda argument so it is cast to binary once rather than once per span.
        return F.transform(F.array(formatted.cast("binary")), extract_spans)[0]


def _render_turn(template: ChatTemplate) -> Column:
    """Render ``role`` and ``text`` at the lowest escape level that round-trips, returning the block and level."""
    expected = F.array(F.struct("role", "text"))
    candidates = {
        level: template.render(F.col("role"), F.col("text"), level)
        for level in EscapeLevel
    }
    return F.coalesce(
        *(
            F.when(
                template.parse(block) == expected,
                F.struct(block.alias("block"), F.lit(int(level)).alias("level")),
            )
            for level, block in candidates.items()
        )
    )


def _loss_span(template: ChatTemplate, cumulative_window: Window) -> Column:
    """Return the offset and length of a rendered ``block``'s text in its conversation, in code points and bytes."""
    header = F.substring_index("block", "\n", 1)
    footer = F.lit(template.end + "\n")
    fields = []
    for prefix, length_fn in (("", F.length), ("byte_", F.octet_length)):
        length = length_fn("block") - length_fn(header) - 1 - length_fn(footer)
        start = (
            F.sum(length_fn("block")).over(cumulative_window)
            - length_fn(footer)
            - length
        )
        fields += [
            start.cast("int").alias(f"{prefix}start"),
            length.alias(f"{prefix}length"),
        ]
    return F.struct(*fields)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: tuple[str, ...] = ("assistant",),
    turns_per_part: int | None = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one training text per conversation ``part``.

    Conversations are split into parts by turn number so that no task holds an unbounded conversation in memory.
    Concatenating the parts in order gives the full conversation. With ``turns_per_part=None`` there is only part 0.

    Returns ``conv_id``, ``part``, ``formatted``, ``loss_spans`` (zero-based text spans of the ``loss_roles``
    turns), ``escaped_turns``, and ``round_trip`` (true if the formatted text parses back to the input turns).

    A null role or text is treated as empty, null turn numbers sort first, and rows with a null ``conv_id`` form
    one conversation. Ties on turn number are broken by role and text, and duplicate rows are kept.
    Other columns are ignored.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    part = (
        F.floor(F.greatest("turn", F.lit(0)) / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("long")
    )
    turn_window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    # Render after the shuffle and sort, because raw turns are smaller than rendered ones.
    rendered_turns = (
        turns.select("conv_id", part.alias("part"), "turn", role, text)
        .withColumn("place", F.row_number().over(turn_window))
        .withColumns(
            {
                "rendering": _render_turn(template),
                "source_hash": F.xxhash64("role", "text"),
            }
        )
        .select("*", "rendering.*")
        .withColumn(
            "span",
            F.when(
                F.col("role").isin(*loss_roles), _loss_span(template, cumulative_window)
            ),
        )
    )
    parts = rendered_turns.groupBy("conv_id", "part").agg(
        F.sort_array(
            F.collect_list(F.struct("place", "block", "span", "source_hash"))
        ).alias("turns"),
        F.count_if(F.col("level") > int(EscapeLevel.NONE)).alias("escaped_turns"),
    )

    parsed_hashes = F.transform(
        template.parse(F.col("formatted")),
        lambda turn: F.xxhash64(turn.role, turn.text),
    )
    return parts.withColumn("formatted", F.array_join("turns.block", "")).select(
        "conv_id",
        "part",
        "formatted",
        F.array_compact("turns.span").alias("loss_spans"),
        "escaped_turns",
        (parsed_hashes == F.col("turns.source_hash")).alias("round_trip"),
    )
