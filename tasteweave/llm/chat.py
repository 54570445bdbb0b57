"""Format conversations as training text, split into segments with a loss mask."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    bool_and,
    coalesce,
    col,
    concat,
    expr,
    lag,
    lit,
    max_by,
    posexplode,
    regexp_extract_all,
    replace,
    row_number,
    struct,
    transform,
    zip_with,
)

from tasteweave.functions import aliased_columns

TURN_PARTS = ("header", "text", "footer")
# Escape delimiters: the n-th control string is escaped as n between these brackets, with 0 reserved for _OPEN itself.
_OPEN, _CLOSE = "⟦", "⟧"
# Allowed next roles for each state. The state is the previous turn's role, or None at the start.
_DEFAULT_ROLE_TRANSITIONS = {
    None: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant", "tool"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn format, the allowed role transitions, and which parts contribute to the loss.

    A turn consists of a header (`turn_start`, the role, `role_end`), the text and a footer (`turn_end`, `turn_gap`).
    The defaults produce ChatML. Add "footer" to `trained_parts` to teach the model when to stop.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    turn_gap: str = "\n"
    reserved: Sequence[str] = ("<|endoftext|>",)
    transitions: Mapping[str | None, Sequence[str]] = field(
        default_factory=_DEFAULT_ROLE_TRANSITIONS.copy
    )
    final_roles: Sequence[str] = ("assistant",)
    trained_roles: Sequence[str] = ("assistant",)
    trained_parts: Sequence[str] = ("text",)

    def __post_init__(self):
        for control in (*self._controls[1:], self.role_end):
            if (
                not control
                or control.isdigit()
                or _OPEN in control
                or _CLOSE in control
            ):
                raise ValueError(
                    f"the control string {control!r} could be taken for part of an escape"
                )
        if any(
            self.turn_end.startswith(self.turn_end[offset:])
            for offset in range(1, len(self.turn_end))
        ):
            raise ValueError(
                "turn_end overlaps itself, so the end of a text could be taken for its start"
            )
        if not set(self.trained_parts) <= set(TURN_PARTS):
            raise ValueError(f"the parts of a turn are {TURN_PARTS}")

    @property
    def _controls(self) -> list[str]:
        return [_OPEN, self.turn_start, self.turn_end, *self.reserved]

    def escape(self, text: Column, *extra_controls: str) -> Column:
        for index, control in enumerate([*self._controls, *extra_controls]):
            text = replace(text, lit(control), lit(f"{_OPEN}{index}{_CLOSE}"))
        return text

    def unescape(self, text: Column, *extra_controls: str) -> Column:
        for index, control in reversed(
            list(enumerate([*self._controls, *extra_controls]))
        ):
            text = replace(text, lit(f"{_OPEN}{index}{_CLOSE}"), lit(control))
        return text

    def allows(self, state: Column, role: Column) -> Column:
        allowed = lit(False)
        for from_state, next_roles in self.transitions.items():
            allowed |= state.eqNullSafe(from_state) & role.isin(*next_roles)
        return allowed

    def segments(self, role: Column, text: Column) -> Column:
        """Format one turn as an array of (part, text, loss) structs."""
        header = concat(
            lit(self.turn_start), self.escape(role, self.role_end), lit(self.role_end)
        )
        contents = header, self.escape(text), lit(self.turn_end + self.turn_gap)

        def build_segment(part: str, content: Column) -> Column:
            loss_mask = role.isin(*self.trained_roles) & lit(part in self.trained_parts)
            return struct(
                lit(part).alias("part"), content.alias("text"), loss_mask.alias("loss")
            )

        return array(*map(build_segment, TURN_PARTS, contents))

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into an array of (role, text) structs."""
        start, role_end, end = map(
            _escape_regex, (self.turn_start, self.role_end, self.turn_end)
        )
        turn_pattern = lit(f"(?s){start}(.*?){role_end}(.*?){end}")

        def unescape_turn(role: Column, text: Column) -> Column:
            return struct(
                self.unescape(role, self.role_end).alias("role"),
                self.unescape(text).alias("text"),
            )

        return zip_with(
            regexp_extract_all(formatted, turn_pattern, 1),
            regexp_extract_all(formatted, turn_pattern, 2),
            unescape_turn,
        )


CHATML = ChatTemplate()


def _escape_regex(text: str) -> str:
    """Return a Java regular expression that matches `text` literally."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)


def validate_turn_order(
    turns: DataFrame, template: ChatTemplate = CHATML, stretch_turns: int = 1024
) -> DataFrame:
    """Validate role transitions, returning (conv_id, position, role, text, in_order) for each row of `turns`.

    An invalid transition sets `in_order` to false, and the state machine continues from that turn's role.
    To limit skew, long conversations are split across tasks in chunks of `stretch_turns` turn numbers. The
    per-conversation window sees only one summary row per chunk, to compute its starting position and state.

    A null role or text becomes an empty string. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows count as separate turns. Rows with a null conv_id form one conversation. Text is never
    truncated. Other columns are ignored, and empty input produces empty output.
    """
    chunk_key = f"named_struct('conv_id', conv_id, 'number', turn div {stretch_turns})"
    chunked_df = turns.select(
        "turn",
        *aliased_columns(
            stretch=chunk_key, role="coalesce(role, '')", text="coalesce(text, '')"
        ),
    )
    chunk_stats_df = chunked_df.groupBy("stretch").agg(
        *aliased_columns(n_turns="count(*)", exit_state="max(struct(turn, role)).role")
    )
    conversation_window = Window.partitionBy("stretch.conv_id").orderBy(
        asc_nulls_last("stretch.number")
    )
    chunk_starts_df = chunk_stats_df.select(
        "stretch",
        (F.sum("n_turns").over(conversation_window) - col("n_turns")).alias(
            "turns_before"
        ),
        lag("exit_state").over(conversation_window).alias("entry_state"),
    )
    chunk_window = Window.partitionBy("stretch").orderBy("turn", "role", "text")
    state = coalesce(lag("role").over(chunk_window), "entry_state").alias("state")
    position = (col("turns_before") + row_number().over(chunk_window) - 1).alias(
        "position"
    )
    turn_states_df = chunked_df.join(chunk_starts_df, "stretch").select(
        "stretch.conv_id", position, "role", "text", state
    )
    return turn_states_df.withColumn(
        "in_order", template.allows(col("state"), col("role"))
    ).drop("state")


def format_segments(
    turns: DataFrame, template: ChatTemplate = CHATML, stretch_turns: int = 1024
) -> DataFrame:
    """Return (conv_id, segment_no, role, in_order, part, text, loss) for each turn's header, escaped text and footer.

    Out-of-order turns are flagged but not dropped. See `validate_turn_order` for null and duplicate handling.
    """
    parts = posexplode(template.segments(col("role"), col("text"))).alias(
        "part_no", "segment"
    )
    segments = validate_turn_order(turns, template, stretch_turns).select("*", parts)
    segment_no_expr = f"position * {len(TURN_PARTS)} + part_no AS segment_no"
    return segments.selectExpr(
        "conv_id", segment_no_expr, "role", "in_order", "segment.*"
    )


def render_conversations(
    segments: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Build one training example per conversation: (conv_id, segments, formatted, valid, complete).

    A conversation is `valid` if all its turns are in order, and `complete` if its last role is in `final_roles`.
    Each example must fit in a single row; write the segments directly if conversations may be larger.
    """
    aggregated_df = segments.groupBy("conv_id").agg(
        expr("sort_array(collect_list(struct(segment_no, text, loss)))").alias(
            "segments"
        ),
        bool_and("in_order").alias("valid"),
        max_by("role", "segment_no").isin(*template.final_roles).alias("complete"),
    )
    return aggregated_df.selectExpr(
        "conv_id",
        "segments",
        "array_join(segments.text, '') AS formatted",
        "valid",
        "complete",
    )


def audit_conversations(
    conversations: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Parse `render_conversations` output and compute counts and SHA-256 digests of the turns and the loss text."""
    loss_segments = expr("filter(segments, segment -> segment.loss).text")
    loss_text = array_join(
        transform(loss_segments, lambda text: template.unescape(text)), ""
    )
    parsed_df = conversations.withColumns(
        {"turns": template.parse(col("formatted")), "loss_text": loss_text}
    )
    audit_columns = aliased_columns(
        n_turns="bigint(size(turns))",
        turns_sha256=r"sha2(array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), ''), 256)",
        loss_chars="bigint(length(loss_text))",
        loss_sha256="sha2(loss_text, 256)",
        formatted_chars="bigint(length(formatted))",
    )
    return parsed_df.select("conv_id", *audit_columns, "valid", "complete")
