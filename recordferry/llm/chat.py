"""Format conversations for training using only built-in Spark functions.

A template defines each role's markers and a finite-state machine with a start state and one state per role.
The state machine validates turn order and emits segments, each with a loss flag. Long conversations are
split into parts: the state machine runs on each part independently and then over the part summaries, so a
conversation's full text never has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from itertools import chain, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordferry.operators.ordering import number_rows
from recordferry.operators.skew import salted_join
from recordferry.workspace import save

ESCAPE = "\\"


@dataclass(frozen=True)
class Role:
    """A state in the state machine: the role's markers, loss mask settings and allowed transitions."""

    opening: str
    closing: str
    then: Collection[str]
    may_end: bool = False
    text_loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format. ``first`` lists the roles that may start a conversation. Turns with an undeclared role use
    ``other_markers``: an opening marker, a separator between the role and the text, and a closing marker.
    """

    roles: Mapping[str, Role]
    first: Collection[str]
    other_markers: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self) -> None:
        if undeclared := set(self.first).union(
            *(role.then for role in self.roles.values())
        ) - set(self.roles):
            raise ValueError(
                f"Transitions lead to undeclared roles: {sorted(undeclared)}"
            )
        if len(set(self.openings) - set(self.closings)) != len(self.openings):
            raise ValueError("Every role needs an opening marker of its own")
        for marker, other in product(self.markers, repeat=2):
            if len(marker) < 2 or ESCAPE in marker:
                raise ValueError(
                    f"{marker!r} needs two characters and no backslash, or it cannot be escaped"
                )
            if (
                marker != other
                and marker in other
                or any(other.startswith(marker[n:]) for n in range(1, len(marker)))
            ):
                raise ValueError(
                    f"{marker!r} overlaps {other!r}, so a text could complete one of them"
                )

    @property
    def openings(self) -> list[str]:
        return [*(role.opening for role in self.roles.values()), self.other_markers[0]]

    @property
    def closings(self) -> list[str]:
        return [*(role.closing for role in self.roles.values()), self.other_markers[2]]

    @property
    def markers(self) -> list[str]:
        return sorted({*self.openings, *self.closings, self.other_markers[1]})

    def setting(self, role: Column, field_name: str, default: Column) -> Column:
        """Look up a field of the role's definition, falling back to ``default`` for an undeclared role."""
        return F.coalesce(
            _lookup(
                {key: getattr(value, field_name) for key, value in self.roles.items()},
                role,
            ),
            default,
        )

    def allows(self, state: Column, role: Column) -> Column:
        """Check whether the transition from ``state`` to ``role`` is allowed. Null is the start state."""
        is_allowed = F.when(state.isNull(), role.isin(*self.first))
        for name, role_spec in self.roles.items():
            is_allowed = is_allowed.when(state == name, role.isin(list(role_spec.then)))
        return is_allowed.otherwise(False)


INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("<<SYS>>", "<</SYS>>", then=["user"]),
        "user": Role("[INST]", "[/INST]", then=["assistant"]),
        "assistant": Role("<s>", "</s>", then=["user"], may_end=True, text_loss=True),
    },
    first=["system", "user"],
)


def _lookup(mapping: Mapping, key: Column) -> Column:
    return F.try_element_at(F.create_map(*map(F.lit, chain(*mapping.items()))), key)


def _marker_pattern(markers: Iterable[str]) -> str:
    return "|".join(rf"\Q{marker}\E" for marker in markers)


def _struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def escape(text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """Double every backslash, and escape every marker by inserting a backslash after its first character."""
    escaped_text = F.replace(text, F.lit(ESCAPE), F.lit(2 * ESCAPE))
    return F.regexp_replace(
        escaped_text, f"(?s)(?={_marker_pattern(template.markers)}).", r"$0\\"
    )


def unescape(text: Column) -> Column:
    """Reverse ``escape``, regardless of the template used."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _segments(turn: Column, template: ChatTemplate) -> Column:
    role, (prefix, separator, suffix), no_loss = (
        turn["role"],
        map(F.lit, template.other_markers),
        F.lit(False),
    )
    opening = template.setting(
        role, "opening", F.concat(prefix, escape(role, template), separator)
    )
    return F.array(
        _struct(text=opening, loss=no_loss),
        _struct(
            text=escape(turn["text"], template),
            loss=template.setting(role, "text_loss", no_loss),
        ),
        _struct(
            text=template.setting(role, "closing", suffix),
            loss=template.setting(role, "closing_loss", no_loss),
        ),
    )


def _run_state_machine(
    summaries: Column, initial: Column, template: ChatTemplate
) -> Column:
    """Run the state machine over consecutive summaries, each covering a single turn or a whole part.

    A summary holds the ``position`` and ``role`` of its first turn, the ``state`` after its last turn, and the
    position of its first invalid transition in ``fault``. Returns ``initial`` merged with all the summaries.
    """

    def merge(acc: Column, summary: Column) -> Column:
        transition_fault = F.when(
            ~template.allows(acc["state"], summary["role"]), summary["position"]
        )
        first_fault = F.coalesce(acc["fault"], transition_fault, summary["fault"])
        return _struct(
            position=acc["position"],
            role=acc["role"],
            state=summary["state"],
            fault=first_fault,
        )

    return F.aggregate(summaries, initial, merge)


def _single_turn_segment(position: Column, role: Column) -> Column:
    return _struct(
        position=position.cast("bigint"),
        role=role,
        state=role,
        fault=F.lit(None).cast("bigint"),
    )


def _loss_spans(segments: Column) -> Column:
    def merge(acc: Column, segment: Column) -> Column:
        length = F.length(segment["text"])
        new_spans = F.array_append(
            acc["spans"], _struct(start=acc["end"], length=length)
        )
        return _struct(
            end=acc["end"] + length,
            spans=F.when(segment["loss"], new_spans).otherwise(acc["spans"]),
        )

    initial = _struct(
        end=F.lit(0), spans=F.array().cast("array<struct<start: int, length: int>>")
    )
    return F.aggregate(segments, initial, merge)["spans"]


def _parts(turns: DataFrame, template: ChatTemplate, part_turns: int) -> DataFrame:
    cleaned = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")],
        F.spark_partition_id().alias("origin"),
    )
    numbered = number_rows(
        cleaned, ["is_unnumbered", "turn", "role", "text", "origin"], ["conversation"]
    )
    part = F.floor((F.col("position") - 1) / part_turns).alias("part")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("position", "role", "text"))
    ).alias("turns")
    turn_summaries = F.transform(
        "turns", lambda turn: _single_turn_segment(turn["position"], turn["role"])
    )
    summary = _run_state_machine(
        F.slice(turn_summaries, 2, part_turns), turn_summaries[0], template
    ).alias("summary")
    segments = F.flatten(
        F.transform("turns", lambda turn: _segments(turn, template))
    ).alias("segments")
    parts = numbered.groupBy("conversation", part).agg(sorted_turns)
    return parts.select(
        "conversation", "part", F.size("turns").alias("turns"), summary, segments
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    part_turns: int = 512,
) -> DataFrame:
    """Apply a chat template, producing one row per ``part_turns`` turns of each conversation.

    Expects ``conv_id``, ``turn``, ``role`` and ``text``. Returns ``conv_id``, a 0-based ``part``, ``segments``
    (each with ``text`` and a ``loss`` flag), the concatenated ``text``, and its ``loss_spans`` in 0-based code
    points. ``is_valid`` is true if the state machine accepts the whole conversation. Otherwise ``first_fault`` is
    the 1-based position of the first out-of-order turn, or one past the last turn if the conversation ends in a
    non-accepting state. Invalid conversations are still formatted.

    A null text or role is treated as empty, and an empty role as undeclared. Null turn numbers sort last, ties are
    broken by role and text, and duplicate rows are separate turns. Rows with a null ``conv_id`` form one
    conversation. Text is never truncated, other columns are ignored, and empty input produces empty output.
    """
    parts = save(_parts(turns, template, part_turns))
    initial = _single_turn_segment(F.lit(0), F.lit(None).cast("string"))
    merged_summary = _run_state_machine(
        F.sort_array(F.collect_list("summary")), initial, template
    ).alias("run")
    final_states = parts.groupBy("conversation").agg(
        merged_summary, F.sum("turns").alias("turns")
    )
    end_fault = F.when(
        ~template.setting(F.col("run.state"), "may_end", F.lit(False)),
        F.col("turns") + 1,
    )
    validation_results = final_states.select(
        "conversation", F.coalesce("run.fault", end_fault).alias("first_fault")
    )
    return salted_join(
        parts, validation_results, ["conversation"], "left", ["part"]
    ).select(
        "conversation.conv_id",
        "part",
        "segments",
        F.array_join("segments.text", "").alias("text"),
        _loss_spans(F.col("segments")).alias("loss_spans"),
        F.col("first_fault").isNull().alias("is_valid"),
        "first_fault",
    )


def parse_turns(text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """Parse formatted text into an array of turns, each with a ``role`` and ``text``."""
    prefix, separator, _ = (
        _marker_pattern([marker]) for marker in template.other_markers
    )
    roles = {role.opening: name for name, role in template.roles.items()}
    pattern = F.lit(
        f"(?s)(?:({_marker_pattern(roles)})|{prefix}(.*?){separator})(.*?)(?:{_marker_pattern(template.closings)})"
    )
    matches = F.arrays_zip(
        *[F.regexp_extract_all(text, pattern, group) for group in (1, 2, 3)]
    )

    def parse_turn(match: Column) -> Column:
        return _struct(
            role=F.coalesce(_lookup(roles, match["0"]), unescape(match["1"])),
            text=unescape(match["2"]),
        )

    return F.transform(matches, parse_turn)


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated."""
    span_texts = F.transform(
        loss_spans,
        lambda span: unescape(F.substring(text, span["start"] + 1, span["length"])),
    )
    return F.array_join(span_texts, "")
