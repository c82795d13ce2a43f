"""Format conversations for training with role markers, loss masks and turn order validation.

A template defines a finite-state machine whose states are ``START`` and the roles. Each turn
transitions to its role, and is valid if the previous state is in that role's ``follows``. Invalid
transitions still update the state, so each error is reported only once.
"""

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    floor,
    is_valid_utf8,
    lag,
    length,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    row_number,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from stridebook.llm.expressions import let

START = "<start>"

_UNKNOWN = "<unknown>"
_BLOCK_TURNS = 4096


@dataclass(frozen=True)
class Role:
    """A chat role's markers, allowed previous states and loss mask settings."""

    name: str
    opening: str
    closing: str
    follows: tuple[str, ...]
    may_end: bool = False
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format: roles, conversation prefix and control strings to escape in message text.

    Turns with an unknown role use the three ``stranger`` markers: before the role name, between
    the role name and the text, and after the text.
    """

    roles: tuple[Role, ...]
    beginning: str
    stranger: tuple[str, str, str]
    controls: tuple[str, ...]

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string has at least two characters and no backslash"
            )
        for first, second in product(self.controls, repeat=2):
            if any(second.startswith(first[i:]) for i in range(1, len(first))):
                raise ValueError(
                    f"the end of {first!r} could be taken for part of {second!r}"
                )
        role_markers = [
            marker for role in self.roles for marker in (role.opening, role.closing)
        ]
        for marker in (*role_markers, *self.stranger):
            if not any(control in marker for control in self.controls):
                raise ValueError(f"the marker {marker!r} holds no control string")

    def escape(self, text: Column) -> Column:
        """Double each backslash and insert one after the first character of each control string."""
        patterns = (f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.controls)
        pattern = "|".join([r"\\", *patterns])
        # Match on the first character to avoid testing every control string at every position.
        first_chars = "".join(
            sorted({"\\", *(control[0] for control in self.controls)})
        )
        escaped = regexp_replace(
            text, f"[{re.escape(first_chars)}](?<={pattern})", r"$0\\"
        )
        return when(_is_plain(text, first_chars), text).otherwise(escaped)

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        unescaped = regexp_replace(text, r"(?s)\\(.)", "$1")
        return when(_is_plain(text, "\\"), text).otherwise(unescaped)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns, each with ``role`` and ``text``."""
        patterns = [
            re.escape(role.opening) + _pattern_up_to(role.closing)
            for role in self.roles
        ]
        fallback = re.escape(self.stranger[0]) + "".join(
            map(_pattern_up_to, self.stranger[1:])
        )

        def parse_turn(turn: Column) -> Column:
            def extract_text(role: Role) -> Column:
                size = length(turn) - len(role.opening + role.closing)
                text = let(substring(turn, len(role.opening) + 1, size), self.unescape)
                return when(turn.endswith(role.closing), text).otherwise("")

            def extract_group(group: int) -> Column:
                return let(
                    regexp_extract(turn, f"(?s){fallback}", group), self.unescape
                )

            known_roles = (
                when(
                    turn.startswith(role.opening),
                    struct(
                        lit(role.name).alias("role"), extract_text(role).alias("text")
                    ),
                )
                for role in self.roles
            )
            unknown_role = struct(
                extract_group(1).alias("role"), extract_group(2).alias("text")
            )
            return coalesce(*known_roles, unknown_role)

        turn_pattern = "(?s)" + "|".join([*patterns, fallback])
        return transform(
            regexp_extract_all(formatted, lit(turn_pattern), 0), parse_turn
        )


def _is_plain(text: Column, special_chars: str) -> Column:
    """Check that text has no ``special_chars`` and no invalid UTF-8, which a regex replaces."""
    return ~reduce(or_, map(text.contains, special_chars)) & is_valid_utf8(text)


def _pattern_up_to(marker: str) -> str:
    """Build a regex equivalent to ``(.*?)marker`` that skips text that cannot start the marker."""
    escaped = re.escape(marker)
    return f"((?:[^{re.escape(marker[0])}]+|(?!{escaped}).)*+){escaped}"


INSTRUCTION_TEMPLATE = ChatTemplate(
    roles=(
        Role("system", "<<SYS>>\n", "\n<</SYS>>\n", follows=(START,)),
        Role("user", "[INST] ", " [/INST]", follows=(START, "system", "assistant")),
        Role(
            "assistant",
            "[REPLY] ",
            "</s>",
            ("user", "tool"),
            may_end=True,
            loss_on_text=True,
        ),
        Role("tool", "[TOOL] ", " [/TOOL]", follows=("assistant", "tool")),
    ),
    beginning="<s>",
    stranger=("[ROLE]", "[SAYS] ", " [/ROLE]"),
    controls=(
        *("<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]", "[REPLY]"),
        *("[TOOL]", "[/TOOL]", "[ROLE]", "[SAYS]", "[/ROLE]"),
    ),
)


def format_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per input row with ``conv_id``, a zero-based ``position``, ``role``,
    ``segments`` (each a ``text`` and its ``loss`` flag) and a nullable ``fault``: ``unknown_role``,
    ``out_of_order``, or ``unfinished`` if the last turn's role may not end a conversation.

    Null texts and roles are treated as empty. Rows with a null ``turn`` sort last, and ties are
    broken by role, then text. Duplicate rows are separate turns. Rows with a null ``conv_id`` form
    one conversation. Other columns are ignored. Long conversations are split into blocks and
    formatted in parallel.
    """
    role, state = col("role"), col("state")
    role_names = [spec.name for spec in template.roles]

    def lookup_role(field: str, default: Column) -> Column:
        values = lit([getattr(spec, field) for spec in template.roles])
        return coalesce(
            try_element_at(map_from_arrays(lit(role_names), values), role), default
        )

    def build_segment(text: Column, loss: Column) -> Column:
        return struct(text.alias("text"), loss.alias("loss"))

    before_role, before_text, after_text = map(lit, template.stranger)
    opening = lookup_role(
        "opening", concat(before_role, template.escape(role), before_text)
    )
    prefix = when(col("position") == 0, template.beginning).otherwise("")
    false_lit = lit(False)
    segments = array(
        build_segment(concat(prefix, opening), false_lit),
        build_segment(
            template.escape(col("text")), lookup_role("loss_on_text", false_lit)
        ),
        build_segment(
            lookup_role("closing", after_text),
            lookup_role("loss_on_closing", false_lit),
        ),
    )

    transitions = array(
        *((role == r.name) & state.isin(*r.follows) for r in template.roles)
    )
    fault = (
        when(~role.isin(role_names), "unknown_role")
        .when(~array_contains(transitions, True) & (state != _UNKNOWN), "out_of_order")
        .when(col("is_last") & ~lookup_role("may_end", false_lit), "unfinished")
    )
    df = turns.select(
        "conv_id",
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    return _add_turn_order(
        df, when(role.isin(role_names), role).otherwise(_UNKNOWN)
    ).select(
        "conv_id", "position", "role", segments.alias("segments"), fault.alias("fault")
    )


def _add_turn_order(turns: DataFrame, next_state: Column) -> DataFrame:
    """Add each turn's ``position``, previous ``state`` and ``is_last`` flag.

    Turns are sorted only within blocks of turn numbers. Each block's initial state and position
    are derived from one summary row per preceding block.
    """
    turns = turns.withColumn("block", floor(col("turn") / _BLOCK_TURNS))
    last_state = F.max(struct("turn", "role", next_state.alias("state"))).state
    blocks = turns.groupBy(struct("conv_id", "block").alias("part")).agg(
        count("*").alias("size"), last_state.alias("last_state")
    )
    conv_window = Window.partitionBy("part.conv_id").orderBy(
        col("part.block").asc_nulls_last()
    )
    block_starts = blocks.select(
        "part",
        (F.sum("size").over(conv_window) - col("size")).alias("first_position"),
        lag("last_state", default=START).over(conv_window).alias("first_state"),
        F.sum("size").over(Window.partitionBy("part.conv_id")).alias("n_turns"),
    )
    block_window = Window.partitionBy("part").orderBy("turn", "role", "text")
    return (
        turns.withColumn("part", struct("conv_id", "block"))
        .join(block_starts, "part")
        .withColumn(
            "position", col("first_position") + row_number().over(block_window) - 1
        )
        .withColumn(
            "state", coalesce(lag(next_state).over(block_window), "first_state")
        )
        .withColumn("is_last", col("position") == col("n_turns") - 1)
    )
