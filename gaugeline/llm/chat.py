"""Format conversations for training, with a loss mask.

A template defines a finite-state machine whose state is the previous role. It specifies the allowed
transitions, the accepting states, and the output of each turn: text segments with a loss flag each.
Very long conversations are split into ranges of turns, so none has to fit in a single task.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, islice, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    every,
    flatten,
    floor,
    lit,
    max_by,
    regexp_replace,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeline.functions import measures as M
from gaugeline.llm.batches import slice_batches
from gaugeline.llm.expressions import nested_literal, let, prefix_scan, text_or_empty
from gaugeline.operators.scan import PrefixScan

ESCAPE = "\\"

_DIGEST_BATCH_SIZE = 2000
_DIGEST_SCHEMA = (
    "n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, formatted_chars BIGINT, "
    "in_order BOOLEAN, complete BOOLEAN"
)


@dataclass(frozen=True)
class Role:
    """A template state: its turn delimiters, allowed next roles, and whether it may end a conversation."""

    opening: str
    closing: str
    followed_by: Sequence[str]
    may_end: bool = False
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format. ``begin`` prefixes each conversation, and ``first`` lists the allowed initial roles.

    An undeclared role is rendered as its name and text between the three ``undeclared`` delimiters.
    """

    roles: Mapping[str, Role]
    first: Sequence[str]
    begin: str = "<s>"
    undeclared: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self):
        delimiters = self.marks
        openings = [role.opening for role in self.roles.values()]
        if any(len(delim) < 2 or ESCAPE in delim for delim in delimiters) or len(
            set(openings)
        ) < len(openings):
            raise ValueError(
                "marks need two characters and no backslash, and each role its own opening"
            )
        for left, right in product(delimiters, repeat=2):
            if (
                left != right
                and right in left
                or any(right.startswith(left[i:]) for i in range(1, len(left)))
            ):
                raise ValueError(
                    f"the marks {left!r} and {right!r} overlap, so turns could not be read back"
                )

    @property
    def marks(self) -> list[str]:
        """The template's distinct delimiters, sorted."""
        role_delimiters = (
            delim
            for role in self.roles.values()
            for delim in (role.opening, role.closing)
        )
        return sorted({self.begin, *self.undeclared, *role_delimiters})

    @property
    def any_mark(self) -> str:
        return "|".join(map(re.escape, self.marks))

    def escaped(self, text: Column) -> Column:
        """Escape ``text`` by doubling backslashes and inserting one after the first character of each delimiter."""
        return regexp_replace(text, rf"(?s)\\|(?={self.any_mark}).", r"$0\\")

    def turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text into (role, unescaped text) pairs."""
        role_by_opening = {role.opening: name for name, role in self.roles.items()}
        pieces = re.split(f"({self.any_mark})", formatted)
        for before, delim, after in zip(pieces[::2], pieces[1::2], pieces[2::2]):
            if delim in role_by_opening:
                yield role_by_opening[delim], unescape(after)
            elif delim == self.undeclared[1]:
                yield unescape(before), unescape(after)


INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("<<SYS>>", "<</SYS>>", followed_by=["user"]),
        "user": Role("[INST]", "[/INST]", followed_by=["assistant"]),
        "assistant": Role(
            "[ANSWER]", "</s>", followed_by=["user"], may_end=True, loss_on_text=True
        ),
    },
    first=["system", "user"],
)


def unescape(text: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", text)


def format_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Apply the template to ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), returning one row per turn.

    Columns: ``conv_id``, ``position`` (1-based), ``role``, ``in_order`` (the transition is valid),
    ``may_end`` and ``segments``, an array of ``text`` and ``loss``. An out-of-order turn is flagged but
    still emitted, and the state machine continues from its role.

    A null text or role is treated as empty. Null ``conv_id`` values form one conversation. Null turns sort
    first, ties are broken by role and text hash, and duplicate rows are preserved. Other columns are ignored.
    """
    df = turns.select(
        "conv_id",
        "turn",
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )
    scan = PrefixScan(
        "conv_id",
        ["turn", "role", "tie"],
        so_far={"position": M.count()},
        before={"state": M.latest("role")},
    )
    df = scan.apply(df.withColumn("tie", xxhash64("text")))

    states = nested_literal(
        {name: vars(role) for name, role in template.roles.items()},
        "MAP<STRING, STRUCT<opening: STRING, closing: STRING, followed_by: ARRAY<STRING>, may_end: BOOLEAN, "
        "loss_on_text: BOOLEAN, loss_on_closing: BOOLEAN>>",
    )
    is_first = col("position") == 1
    role = try_element_at(states, col("role"))
    allowed_roles = when(
        is_first, nested_literal(list(template.first), "ARRAY<STRING>")
    )
    allowed_roles = allowed_roles.otherwise(
        try_element_at(states, col("state"))["followed_by"]
    )
    before_name, after_name, after_text = map(lit, template.undeclared)
    opening = coalesce(
        role["opening"], concat(before_name, template.escaped(col("role")), after_name)
    )

    def make_segment(text: Column, loss: Column) -> Column:
        return struct(text.alias("text"), loss.eqNullSafe(True).alias("loss"))

    segments = array(
        make_segment(
            concat(when(is_first, template.begin).otherwise(""), opening), lit(False)
        ),
        make_segment(template.escaped(col("text")), role["loss_on_text"]),
        make_segment(coalesce(role["closing"], after_text), role["loss_on_closing"]),
    )
    return df.select(
        "conv_id",
        "position",
        "role",
        array_contains(allowed_roles, col("role")).eqNullSafe(True).alias("in_order"),
        role["may_end"].eqNullSafe(True).alias("may_end"),
        segments.alias("segments"),
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    turns_per_part: int = 256,
) -> DataFrame:
    """Concatenate the segments from :func:`format_turns` into numbered parts of at most ``turns_per_part`` turns.

    Columns: ``conv_id``, ``part`` (0-based), ``text``, ``loss_spans`` (``start`` and exclusive ``end`` in code
    points), ``in_order`` (every transition in the part is valid) and ``may_end`` (from the part's last turn).
    """
    part = floor((col("position") - 1) / turns_per_part).alias("part")
    sorted_turns = sort_array(collect_list(struct("position", "segments")))
    parts = (
        format_turns(turns, template)
        .groupBy("conv_id", part)
        .agg(
            flatten(sorted_turns["segments"]).alias("segments"),
            every("in_order").alias("in_order"),
            max_by("may_end", "position").alias("may_end"),
        )
    )

    def build_loss_spans(ends: Column) -> Column:
        def to_span(segment: Column, end: Column) -> Column:
            return when(
                segment["loss"],
                struct(
                    (end - F.length(segment["text"])).alias("start"), end.alias("end")
                ),
            )

        return array_compact(zip_with("segments", ends, to_span))

    ends = prefix_scan(
        transform("segments.text", F.length), lambda acc, length: acc + length
    )
    text = array_join("segments.text", "").alias("text")
    return parts.select(
        "conv_id",
        "part",
        text,
        let(ends, build_loss_spans).alias("loss_spans"),
        "in_order",
        "may_end",
    )


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Audit the output of :func:`format_conversations` by re-parsing it, returning one row per conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. ``complete`` is true if the state machine
    accepts the conversation. SHA-256 is sequential, so a conversation's parts stream through one task.
    """
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def compute_digest(conv_id: int | None, parts: Iterator[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        row = {
            "conv_id": conv_id,
            "n_turns": 0,
            "loss_chars": 0,
            "formatted_chars": 0,
            "in_order": True,
        }
        for part in parts:
            for role, text in template.turns(part["text"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                row["n_turns"] += 1
            loss_text = "".join(
                unescape(part["text"][span["start"] : span["end"]])
                for span in part["loss_spans"]
            )
            loss_hash.update(loss_text.encode())
            row["loss_chars"] += len(loss_text)
            row["formatted_chars"] += len(part["text"])
            row["in_order"] &= part["in_order"]
            row["complete"] = row["in_order"] and part["may_end"]
        return row | {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part for rows in slice_batches(batches, "text") for part in rows.to_pylist()
        )
        digests = (
            compute_digest(*conversation)
            for conversation in groupby(parts, itemgetter("conv_id"))
        )
        while rows := list(islice(digests, _DIGEST_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(audit_partition, schema)
    )
