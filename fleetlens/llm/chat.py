"""Format conversations for training using a declarative chat template.

Each conversation is processed by a finite-state machine whose state is the previous turn's role. The template
defines the allowed role transitions, the text around each turn, and which parts count towards the loss. Every turn
becomes three segments: header, content and footer.

Formatting uses only built-in functions and never collects a whole conversation in one task. The state machine runs
on slices of turns, and only the last role of each slice is carried over to the next.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    lag,
    lit,
    posexplode,
    regexp_replace,
    row_number,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlens.llm.corpus import text_or_empty
from fleetlens.session import register_module_by_value

register_module_by_value(__name__)

TURNS_PER_SLICE = 256

_ESCAPE = "\\"
_DEFAULT_ROLE_TRANSITIONS = {
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant", "tool"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """The turn format, allowed role transitions and loss mask for conversations.

    A turn consists of ``turn_start``, its role, ``role_end``, its text and ``turn_end``. The ``control_strings``
    never occur in escaped text: a backslash is inserted after their first character, and backslashes are doubled.
    """

    turn_start: str = "### "
    role_end: str = ": "
    turn_end: str = "</turn>\n"
    control_strings: tuple[str, ...] = ("###", "</turn>")
    first_roles: tuple[str, ...] = ("system", "user")
    next_roles: Mapping[str, tuple[str, ...]] = field(
        default_factory=_DEFAULT_ROLE_TRANSITIONS.copy
    )
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False

    def __post_init__(self) -> None:
        end_markers = (self.role_end, self.turn_end)
        if any(
            len(marker) < 2 or _ESCAPE in marker
            for marker in (*self.control_strings, *end_markers)
        ):
            raise ValueError(
                "control strings and end markers need two characters or more, and no backslash"
            )
        if not all(
            any(control in marker for control in self.control_strings)
            for marker in (self.turn_start, self.turn_end)
        ):
            raise ValueError("turn_start and turn_end must each hold a control string")
        for marker in end_markers:
            if any(
                marker.endswith(marker[:length]) for length in range(1, len(marker))
            ):
                raise ValueError(
                    f"{marker!r} overlaps itself, so the end of a text could pass for its start"
                )

    def escape(self, text: Column, *extra_controls: str) -> Column:
        """Escape backslashes, control strings and any ``extra_controls`` in ``text``."""
        control_pattern = "|".join(
            map(re.escape, (_ESCAPE, *self.control_strings, *extra_controls))
        )
        return regexp_replace(text, f"(?s)(?={control_pattern}).", r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        """Undo :meth:`escape`."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def accepts(self, state: Column, role: Column) -> Column:
        """Return whether the transition from ``state`` to ``role`` is allowed. The initial state is null."""
        is_allowed = when(state.isNull(), role.isin(*self.first_roles))
        for previous_role, allowed_roles in self.next_roles.items():
            is_allowed = is_allowed.when(
                state == previous_role, role.isin(*allowed_roles)
            )
        return is_allowed.otherwise(False)

    def segments(self, role: Column, text: Column) -> Column:
        """Build the segments of one turn, as an array of structs of ``kind``, ``text`` and ``loss``."""
        is_loss_role = role.isin(*self.loss_roles)
        header = concat(
            lit(self.turn_start), self.escape(role, self.role_end), lit(self.role_end)
        )
        return array(
            _segment("header", header, lit(False)),
            _segment("content", self.escape(text), is_loss_role),
            _segment(
                "footer", lit(self.turn_end), is_loss_role & lit(self.loss_on_turn_end)
            ),
        )


def _segment(kind: str, text: Column, loss: Column) -> Column:
    return struct(lit(kind).alias("kind"), text.alias("text"), loss.alias("loss"))


def _with_states(turns_df: DataFrame, turns_per_slice: int) -> DataFrame:
    """Add ``place``, the turn's zero-based index in its conversation, and ``state``, the previous turn's role."""
    order_cols = ("turn", "role", "text")
    sliced_df = turns_df.withColumn("slice", expr(f"turn div {turns_per_slice}"))
    conversation_window = Window.partitionBy("conv_id").orderBy("slice")
    slice_states_df = (
        sliced_df.groupBy("conv_id", "slice")
        .agg(
            count("*").alias("turns"),
            F.max(struct("turn", "role"))["role"].alias("exit_state"),
        )
        .select(
            struct("conv_id", "slice").alias("part"),
            lag("exit_state").over(conversation_window).alias("entry_state"),
            (F.sum("turns").over(conversation_window) - col("turns")).alias(
                "turns_before"
            ),
        )
    )
    slice_window = Window.partitionBy("part").orderBy(*order_cols)
    joined_df = sliced_df.withColumn("part", struct("conv_id", "slice")).join(
        slice_states_df, "part"
    )
    return joined_df.withColumns(
        {
            "place": col("turns_before") + row_number().over(slice_window) - 1,
            "state": coalesce(lag("role").over(slice_window), "entry_state"),
        }
    )


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_slice: int = TURNS_PER_SLICE,
) -> DataFrame:
    """Apply the chat template, returning one row per segment.

    ``turns_df`` has ``conv_id``, an integer ``turn``, ``role`` and ``text``; other columns are ignored. The
    output has ``conv_id``, ``position``, ``turn``, ``role``, ``in_order``, ``kind``, ``text`` and ``loss``.
    Concatenating a conversation's segments by ``position`` gives its formatted text. A turn with an invalid
    role transition is still formatted, with ``in_order`` false, and the state machine continues from its role.

    A null role or text is treated as empty, a null turn sorts first, and rows with a null ``conv_id`` form one
    conversation. Rows with the same turn number are all kept, ordered by role and text.
    """
    cleaned_df = turns_df.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    segments_df = _with_states(cleaned_df, turns_per_slice).select(
        "*",
        posexplode(template.segments(col("role"), col("text"))).alias(
            "index", "segment"
        ),
    )
    in_order = template.accepts(col("state"), col("role")).alias("in_order")
    return segments_df.select(
        "conv_id",
        expr("3 * place + index AS position"),
        "turn",
        "role",
        in_order,
        "segment.*",
    )


def _parse_conversation(segments: Iterable[dict], template: ChatTemplate) -> dict:
    """Parse one conversation's formatted text using only its markers, buffering one turn at a time."""
    totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "in_order": True}
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    buffer = ""
    for segment in segments:
        totals["formatted_chars"] += len(segment["text"])
        totals["in_order"] &= segment["in_order"]
        if segment["loss"]:
            loss_text = template.unescape(segment["text"])
            totals["loss_chars"] += len(loss_text)
            loss_hash.update(loss_text.encode())
        *complete_turns, buffer = (buffer + segment["text"]).split(template.turn_end)
        for turn in complete_turns:
            role, _, text = turn.removeprefix(template.turn_start).partition(
                template.role_end
            )
            totals["n_turns"] += 1
            turns_hash.update(
                f"{template.unescape(role)}\n{template.unescape(text)}\n".encode()
            )
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def audit_chats(
    segments_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations into metrics for verifying the loss mask and that no data was lost.

    Returns one row per conversation: ``conv_id``; ``n_turns`` and ``turns_sha256``, over the role, newline, text
    and newline of each turn; ``loss_chars`` and ``loss_sha256`` of the unescaped text included in the loss;
    ``formatted_chars``; and whether all turns were ``in_order``. SHA-256 does not support partial aggregation,
    so each conversation is streamed through a single task, in constant memory.
    """
    schema = StructType.fromDDL(
        f"conv_id {segments_df.schema['conv_id'].dataType.simpleString()}, n_turns bigint, turns_sha256 string, "
        "loss_chars bigint, loss_sha256 string, formatted_chars bigint, in_order boolean"
    )
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        conversations = groupby(rows, lambda row: row["conv_id"])
        audits = (
            {"conv_id": conv_id} | _parse_conversation(segments, template)
            for conv_id, segments in conversations
        )
        while batch_rows := list(islice(audits, 4096)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    projected_df = segments_df.select("conv_id", "position", "text", "loss", "in_order")
    return (
        projected_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .mapInArrow(audit_partition, schema)
    )
