"""Format chat turns as training texts with a loss mask, and parse them back, using only Spark expressions.

Consecutive turns with the same role are merged into one block, e.g. ``<s>user<text>Hi<sep>Anyone there?</s>``, so that
roles alternate and every turn can still be recovered.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.errors import SettingsError, require_at_least
from labelmill.llm.arrays import prefix_scan, extract_substrings
from labelmill.llm.documents import text_or_empty


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format. ``reserved`` lists others a model may recognize, which are also escaped.

    A control string inside a role or text is escaped by inserting a backslash after its first character. If there are
    already backslashes there, one more is added, so escaping is reversible. All other text is left unchanged.
    """

    opening: str = "<s>"
    role_end: str = "<text>"
    turn_break: str = "<sep>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            is_prefix = sum(other.startswith(control) for other in self.controls) > 1
            if (
                len(control) < 2
                or "\\" in control
                or first_chars & set(control[1:])
                or is_prefix
            ):
                raise SettingsError(
                    f"the control string {control!r} could be confused with text or with another one"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (
            self.opening,
            self.role_end,
            self.turn_break,
            self.closing,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        """Escape all control strings in ``text``."""
        return F.regexp_replace(
            text, "|".join(first + rest for first, rest in self._patterns()), r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Restore the original text. Inverse of ``escape``."""
        lookarounds = "|".join(
            rf"(?<={first}\\){rest}" for first, rest in self._patterns()
        )
        return F.regexp_replace(text, rf"\\(?:{lookarounds})", "")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted text into an array of turns, each a struct of ``role`` and ``text``."""

        def parse_block(block_parts: Column) -> Column:
            role = self.unescape(
                F.substr(block_parts[0], F.lit(len(self.opening) + 1))
            ).alias("role")
            texts = F.split(block_parts[1], re.escape(self.turn_break))
            return F.transform(
                texts, lambda text: F.struct(role, self.unescape(text).alias("text"))
            )

        blocks = F.array_remove(F.split(formatted, re.escape(self.closing)), "")
        split_blocks = F.transform(
            blocks, lambda block: F.split(block, re.escape(self.role_end))
        )
        return F.flatten(F.transform(split_blocks, parse_block))

    def masked_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text covered by each loss span."""
        return F.transform(extract_substrings(formatted, loss_spans), self.unescape)

    def _patterns(self) -> list[tuple[str, str]]:
        return [
            (re.escape(control[0]), rf"(?=\\*{re.escape(control[1:])})")
            for control in self.controls
        ]


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    turns_per_segment: int = 512,
) -> DataFrame:
    """Build ``formatted`` and ``loss_spans`` per ``segment`` from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each segment covers ``turns_per_segment`` turn numbers, so long conversations are distributed across tasks.
    Concatenating the segments gives the full conversation. Each span holds the ``start`` and exclusive ``end``, in
    code points, of the text of one ``loss_role`` turn, excluding control strings.

    Null roles and texts are treated as empty. Turns with a null number form a final, null segment. Ties are broken by
    role and text, duplicate rows are kept as separate turns, and rows with a null ``conv_id`` form one conversation.
    Other columns are ignored.
    """
    require_at_least(1, turns_per_segment=turns_per_segment)
    turn = F.struct("turn", text_or_empty("role"), text_or_empty("text"))
    segment = F.floor(F.col("turn") / turns_per_segment).alias("segment")
    segments = turns.groupBy("conv_id", segment).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    rendered = _render_blocks(
        _merge_consecutive_turns(F.col("turns")), template, loss_role
    )
    pieces = F.col("pieces")
    return segments.select("conv_id", "segment", rendered.alias("pieces")).select(
        "conv_id",
        "segment",
        F.array_join(pieces["text"], "").alias("formatted"),
        _compute_loss_spans(pieces).alias("loss_spans"),
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge sorted turns into blocks, each holding one ``role`` and its consecutive ``texts``."""

    def add_turn(blocks: Column, turn: Column) -> Column:
        last_block = F.try_element_at(blocks, F.lit(-1))
        extended_block = last_block.withField(
            "texts", F.array_append(last_block["texts"], turn["text"])
        )
        merged = F.array_append(F.slice(blocks, 1, F.size(blocks) - 1), extended_block)
        appended = F.array_append(
            blocks,
            F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts")),
        )
        return F.when(last_block["role"] == turn["role"], merged).otherwise(appended)

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        add_turn,
    )


def _render_blocks(blocks: Column, template: ChatTemplate, loss_role: str) -> Column:
    """Render blocks as an array of pieces, each a struct of ``text`` and a ``has_loss`` flag."""

    def make_piece(text: Column, has_loss: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(has_loss).alias("has_loss"))

    def render_block(block: Column) -> Column:
        header = F.concat(
            F.lit(template.opening),
            template.escape(block["role"]),
            F.lit(template.role_end),
        )

        def render_turn(text: Column, idx: Column) -> Column:
            prefix = F.when(idx == 0, header).otherwise(template.turn_break)
            return F.array(
                make_piece(prefix),
                make_piece(template.escape(text), block["role"] == loss_role),
            )

        return F.array_append(
            F.flatten(F.transform(block["texts"], render_turn)),
            make_piece(F.lit(template.closing)),
        )

    return F.flatten(F.transform(blocks, render_block))


def _compute_loss_spans(pieces: Column) -> Column:
    def to_span(piece: Column, end: Column) -> Column:
        return F.when(
            piece["has_loss"],
            F.struct((end - F.length(piece["text"])).alias("start"), end.alias("end")),
        )

    end_offsets = prefix_scan(
        F.transform(pieces, lambda piece: F.length(piece["text"]).cast("long"))
    )
    return F.filter(
        F.zip_with(pieces, end_offsets, to_span), lambda span: span.isNotNull()
    )
