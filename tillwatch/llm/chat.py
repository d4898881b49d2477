"""Formatting of conversations as training text with a loss mask, using native DataFrame operations."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import ColumnOrName, as_column, alias_columns
from tillwatch.llm.reply_trees import PATH_COLUMNS, select_partitioned_paths

# Control tokens in this format can't overlap each other or be completed by adjacent text.
_BRACKETED_TOKEN_PATTERN = re.compile(r"<[^<>\[\]\\]+>|\[[^<>\[\]\\]+\]")


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders each turn as `turn_start`, the role, `role_end`, the text and `turn_end`.

    If a role or text contains one of these control tokens, or a `reserved` token that models also treat as special,
    the token is escaped with a backslash after its first character. Already escaped tokens get an extra backslash,
    so removing one always restores the original. All other text is unchanged.
    """

    turn_start: str = "<s>"
    role_end: str = "<|says|>"
    turn_end: str = "</s>"
    reserved: Sequence[str] = ("[INST]", "[/INST]")
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        if not all(map(_BRACKETED_TOKEN_PATTERN.fullmatch, self._controls)) or len(
            set(self._controls)
        ) < len(self._controls):
            raise ValueError(
                "control strings must differ, and each look like <name> or [name]"
            )

    def escape(self, text: ColumnOrName) -> Column:
        """Escape control tokens in `text`. Null becomes an empty string."""
        return F.regexp_replace(F.coalesce(text, F.lit("")), self._opening, r"$1\\")

    def unescape(self, text: ColumnOrName) -> Column:
        return F.regexp_replace(text, self._opening + r"\\", "$1")

    def read_turns(self, formatted: ColumnOrName) -> Column:
        """Parse a formatted conversation into an array of (`role`, `text`) structs."""
        raw_turns = F.split(formatted, re.escape(self.turn_end))

        def parse_turn(turn: Column) -> Column:
            role = F.substring_index(
                F.substring_index(turn, self.role_end, 1), self.turn_start, -1
            )
            text = F.substring_index(turn, self.role_end, -1)
            return F.struct(
                *alias_columns(role=self.unescape(role), text=self.unescape(text))
            )

        return F.transform(F.slice(raw_turns, 1, F.size(raw_turns) - 1), parse_turn)

    def read_trained(self, formatted: ColumnOrName, loss_spans: ColumnOrName) -> Column:
        """Extract the unescaped text of each loss span in a formatted conversation."""

        def extract_spans(encoded: Column) -> Column:
            span_bytes = F.transform(
                loss_spans,
                lambda span: F.substring(encoded, span.byte_start + 1, span.bytes),
            )
            return F.transform(
                span_bytes.cast("array<string>"), lambda text: self.unescape(text)
            )

        # Bind the text to a lambda argument so it is encoded once rather than once per span.
        return F.transform(F.array(as_column(formatted).cast("binary")), extract_spans)[
            0
        ]

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    @property
    def _opening(self) -> str:
        """Regex matching the first character of a control token, whether or not it is already escaped."""
        patterns = (
            rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})"
            for token in self._controls
        )
        return f"({'|'.join(patterns)})"


def format_conversations(
    messages: DataFrame,
    branches: int | None = 1,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Format the best paths of each reply tree, one conversation per path. See `select_best_paths` for the input.

    Each output row has the path's `tree_id`, `branch`, `leaf_id` and `path_score`, the `formatted` text and its
    `loss_spans`. Each span covers the text of one turn from a trained role, as a zero-based `start` and `length` in
    code points and as `byte_start` and `bytes` in UTF-8. A null role or text is rendered as an empty string, and
    other columns are ignored. Each conversation must fit in a single row.
    """
    path_keys = [*PATH_COLUMNS, "piece"]
    header = F.concat(
        F.lit(template.turn_start), template.escape("role"), F.lit(template.role_end)
    )
    turns = select_partitioned_paths(messages, branches).withColumns(
        {"head": header, "text": template.escape("text")}
    )
    rendered = F.concat("head", "text", F.lit(template.turn_end))

    def get_text_offset(length_fn) -> Column:
        running_window = (
            Window.partitionBy(*path_keys)
            .orderBy("turn")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            F.sum(length_fn(rendered)).over(running_window)
            - length_fn("text")
            - length_fn(F.lit(template.turn_end))
        )

    char_fields = alias_columns(
        start=get_text_offset(F.length), length=F.length("text")
    )
    byte_fields = alias_columns(
        byte_start=get_text_offset(F.octet_length), bytes=F.octet_length("text")
    )
    span = F.when(
        F.col("role").isin(list(template.trained_roles)),
        F.struct(*char_fields, *byte_fields),
    )
    rendered_turns = turns.select(
        *path_keys, "turn", *alias_columns(written=rendered, span=span)
    )

    formatted = F.array_join(
        F.sort_array(F.collect_list(F.struct("turn", "written")))["written"], ""
    )
    aggregations = alias_columns(
        formatted=formatted, loss_spans=F.sort_array(F.collect_list("span"))
    )
    return rendered_turns.groupBy(*path_keys).agg(*aggregations).drop("piece")
