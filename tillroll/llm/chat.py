"""Format conversations as training text with a loss mask.

A template defines the turn delimiters, the segments that contribute to the loss, and a finite-state
machine for the allowed role order. Each turn is a transition that maps every state to its next
state. Transitions compose, so a conversation too long for one row is split into parts that are
evaluated separately, and their transitions are then composed in order.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    flatten,
    floor,
    isnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    zip_with,
)

from tillroll.llm.columns import text_or_empty
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import number_rows
from tillroll.sources.scratch import stage_as_parquet

ESCAPE = "\\"

# Maps each state to {role: next state}. The first key is the initial state.
ROLE_TRANSITIONS = {
    "start": {"system": "instructed", "user": "asked"},
    "instructed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked", "tool": "asked"},
}


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format that renders each turn as three segments: `header` with the role, `content` and `footer`.

    `loss` maps each role to the segments to train on. Strings in `control` are escaped in the content
    by inserting a backslash after their first character, and existing backslashes are doubled. This
    stops content from ending its turn or injecting a special token. `read_turns` reverses the escaping.
    """

    header: str = "<turn {role}>\n"
    footer: str = "</turn>\n"
    control: Sequence[str] = ("<turn ", "</turn>", "<|endoftext|>")
    loss: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {"assistant": ("content",)}
    )
    order: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: ROLE_TRANSITIONS
    )
    final_states: Sequence[str] = ("answered",)

    def __post_init__(self):
        if self.header.count("{role}") != 1 or not re.search(
            r"\{role\}[^\w%+.*-]", self.header
        ):
            raise ValueError(
                "The header needs {role} once, followed by white space or a bracket"
            )
        if any(len(marker) < 2 or ESCAPE in marker for marker in self.control):
            raise ValueError(
                "A control string needs two characters and cannot hold a backslash"
            )
        if not any(marker in self.footer for marker in self.control):
            raise ValueError("The footer must hold a control string")
        if any(
            self.footer.startswith(self.footer[offset:])
            for offset in range(1, len(self.footer.rstrip()))
        ):
            raise ValueError(
                "The footer overlaps itself, so the end of a text could be taken for its start"
            )

    def escape(self, text: Column) -> Column:
        control_patterns = [
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self.control
        ]
        return regexp_replace(
            text, "|".join([re.escape(ESCAPE), *control_patterns]), r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def segments(self, turn: Column) -> Column:
        """Build a turn's (kind, text, loss) segments. The role is URL-encoded, which leaves common roles unchanged."""
        prefix, suffix = self.header.split("{role}")
        texts = {
            "header": concat(lit(prefix), url_encode(turn.role), lit(suffix)),
            "content": self.escape(turn.text),
            "footer": lit(self.footer),
        }
        segments = []
        for kind, text in texts.items():
            loss_mask = turn.role.isin(
                [role for role, kinds in self.loss.items() if kind in kinds]
            )
            segments.append(
                struct(
                    lit(kind).alias("kind"), text.alias("text"), loss_mask.alias("loss")
                )
            )
        return array(*segments)

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (role, text) structs, one per turn."""
        prefix, suffix = map(re.escape, self.header.split("{role}"))
        pattern = lit(
            rf"(?s)\G{prefix}([\w%+.*-]*){suffix}(.*?){re.escape(self.footer)}"
        )
        roles, texts = (
            regexp_extract_all(formatted, pattern, group) for group in (1, 2)
        )
        return zip_with(
            roles,
            texts,
            lambda role, text: struct(
                url_decode(role).alias("role"), self.unescape(text).alias("text")
            ),
        )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024
) -> DataFrame:
    """Aggregate (`conv_id`, `turn`, `role`, `text`) rows into one formatted row per conversation.

    The output has `conv_id`, `n_turns`, the formatted `text`, its `segments` with their loss flags,
    and a `status`: `valid`, `unfinished`, or a message naming the first state to reject a role.
    Invalid conversations are still formatted. A conversation with more than `part_turns` turns is
    split into `n_parts` rows numbered by `part`, each with the status of the full conversation.

    A null text or role is treated as empty, and an empty role is never allowed. Null turn numbers sort
    last, ties are broken by role and text, and duplicate rows are kept as separate turns. Rows with a
    null `conv_id` form one conversation. Other columns are ignored, and empty input returns no rows.
    """
    if part_turns < 2:
        raise ValueError("part_turns must be at least 2")
    state_machine = _RoleStateMachine(template)
    message_cols = text_or_empty("role").alias("role"), text_or_empty().alias("text")
    join_key = concat_ws("", col("conv_id").cast("string")).alias("key")
    keyed_turns = turns.select(
        join_key,
        "conv_id",
        struct(isnull("turn").alias("unnumbered"), "turn", *message_cols).alias("turn"),
    )
    long_conv_keys = stage_as_parquet(
        keyed_turns.groupBy("key")
        .count()
        .filter(col("count") > part_turns)
        .select("key")
    )

    short_conv_turns = lookup_join(
        keyed_turns, long_conv_keys, "key", ["turn"], "left_anti"
    ).withColumn("part", lit(0).cast("long"))
    parts = _aggregate_turns(short_conv_turns, state_machine).withColumn(
        "n_parts", lit(1).cast("long")
    )
    if not long_conv_keys.isEmpty():
        parts = parts.unionByName(
            _split_long_conversations(
                lookup_join(keyed_turns, long_conv_keys, "key", ["turn"]),
                state_machine,
                part_turns,
            )
        )
    return parts.withColumn(
        "segments", flatten(transform("turns", template.segments))
    ).select(
        "conv_id",
        "part",
        "n_parts",
        size("turns").cast("long").alias("n_turns"),
        state_machine.status(col("move")).alias("status"),
        concat_ws("", "segments.text").alias("text"),
        "segments",
    )


class _RoleStateMachine:
    """A role order validator with integer states. Each state has its own absorbing error state for invalid roles."""

    def __init__(self, template: ChatTemplate):
        target_states = [
            state
            for transitions in template.order.values()
            for state in transitions.values()
        ]
        self._states = list(dict.fromkeys([*template.order, *target_states]))
        self._template = template

    def move(self, role: Column) -> Column:
        """Return the transition for `role` as an array of next states, indexed by current state."""
        roles = sorted(
            {
                role
                for transitions in self._template.order.values()
                for role in transitions
            }
        )
        transition_by_role = create_map(
            *[lit(item) for name in roles for item in (name, self._next_states(name))]
        )
        return coalesce(
            try_element_at(transition_by_role, role), lit(self._next_states(None))
        )

    def compose(self, transitions: Column) -> Column:
        identity = lit(list(range(2 * len(self._states))))
        return aggregate(
            transitions,
            identity,
            lambda acc, transition: transform(acc, lambda state: transition[state]),
        )

    def status(self, transition: Column) -> Column:
        statuses = [
            "valid" if state in self._template.final_states else "unfinished"
            for state in self._states
        ]
        return lit(
            [*statuses, *(f"wrong role when {state}" for state in self._states)]
        )[transition[0]]

    def _next_states(self, role: str | None) -> list[int]:
        num_states = len(self._states)
        next_states = [
            self._template.order.get(state, {}).get(role) for state in self._states
        ]
        next_indices = [
            self._states.index(state) if state else num_states + index
            for index, state in enumerate(next_states)
        ]
        return [*next_indices, *range(num_states, 2 * num_states)]


def _aggregate_turns(turns: DataFrame, state_machine: _RoleStateMachine) -> DataFrame:
    parts = turns.groupBy("key", "conv_id", "part").agg(
        sort_array(collect_list("turn")).alias("turns")
    )
    return parts.withColumn(
        "move", state_machine.compose(transform("turns.role", state_machine.move))
    )


def _split_long_conversations(
    turns: DataFrame, state_machine: _RoleStateMachine, part_turns: int
) -> DataFrame:
    """Split conversations into parts of at most `part_turns` turns, each with its full conversation's transition."""
    numbered_turns, total_turns = number_rows(
        turns, ["key", "turn"], "position", start=0
    )
    parts = stage_as_parquet(
        _aggregate_turns(
            numbered_turns.withColumn("part", floor(col("position") / part_turns)),
            state_machine,
        )
    )
    summaries = parts.select(
        "key", "part", col("part").alias("first"), lit(1).alias("n_parts"), "move"
    )
    turns_per_group = part_turns
    while turns_per_group < total_turns:
        sorted_parts = sort_array(collect_list(struct("part", "move")))
        summaries = summaries.groupBy(
            "key", floor(col("part") / part_turns).alias("part")
        ).agg(
            F.min("first").alias("first"),
            F.sum("n_parts").alias("n_parts"),
            state_machine.compose(sorted_parts.move).alias("move"),
        )
        turns_per_group *= part_turns
    joined_df = lookup_join(
        parts.drop("move"), stage_as_parquet(summaries.drop("part")), "key", ["part"]
    )
    return joined_df.withColumn("part", col("part") - col("first")).drop("first")
