"""Chat conversations as training text with a loss mask.

A declarative template gives each role its opening and closing marks and says
whether the model learns the role's text.  A finite-state machine over the
roles checks the order of turns.  Control strings inside texts are escaped
reversibly, so a text can never pass for a mark and every conversation can be
read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks around each role's text, the roles whose text is learned, and the allowed order of turns.

    Roles without marks of their own are written between ``other`` marks,
    which also hold the role's name.
    """

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<<SYS>> ", " <</SYS>>"),
        "user": ("[INST] ", " [/INST]"),
        "assistant": ("<s> ", " </s>"),
    })
    other: tuple[str, str, str] = ("[ROLE] ", " [TEXT] ", " [/ROLE]")
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "start": frozenset({"system", "user"}),
        "system": frozenset({"user"}),
        "user": frozenset({"assistant"}),
        "assistant": frozenset({"user"}),
    })

    def controls(self) -> re.Pattern:
        """Matches a backslash, or the first character of a control string."""
        strings = sorted({m.strip() for pair in [*self.marks.values(), self.other] for m in pair})
        return re.compile(r"\\|" + "|".join(f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in strings), re.S)


_ESCAPED = re.compile(r"\\(\\?)")


def escape(text: str, controls: re.Pattern) -> str:
    """Put a backslash into each control string and double each backslash."""
    return controls.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render_turn(role: str | None, text: str | None, template: Template, controls: re.Pattern) -> list[tuple[str, bool]]:
    """The turn's segments: (text, whether the model learns it)."""
    body = escape(text or "", controls)
    if role in template.marks:
        before, after = template.marks[role]
    else:
        before = template.other[0] + escape(role or "", controls) + template.other[1]
        after = template.other[2]
    return [(before, False), (body, role in template.learned), (after, False)]


def read_turn(rendered: str, template: Template) -> tuple[str, str]:
    """Role and text of a rendered turn."""
    for role, (before, after) in template.marks.items():
        if rendered.startswith(before):
            return role, unescape(rendered[len(before):len(rendered) - len(after)])
    role, _, text = rendered[len(template.other[0]):len(rendered) - len(template.other[2])].partition(template.other[1])
    return unescape(role), unescape(text)


SEGMENT = pa.struct([("text", pa.string()), ("loss", pa.bool_())])


def format_conversations(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """One row per turn of every conversation: ``conv_id, position, in_order, segments``.

    ``turns`` has ``conv_id, turn, role, text``; further columns are ignored.
    Rows go by ``turn`` (null first); repeated turn numbers go by role and
    text, and repeated rows all stay.  A null text is empty.  ``in_order`` is
    false where the role may not follow the role before it, and for unknown
    or null roles; such turns are kept, and the machine goes on from there.

    Turns are sorted by conversation and stream through the task, so a
    conversation of any length needs the memory of one batch.
    """
    template = template or Template()
    controls = template.controls()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, position = object(), "start", 0
        for batch in batches:
            positions, in_order, segments = [], [], []
            ids = batch.column("conv_id").to_pylist()
            for conv, role, text in zip(ids, batch.column("role").to_pylist(), batch.column("text").to_pylist()):
                if conv != current:
                    current, state, position = conv, "start", 0
                positions.append(position)
                in_order.append(role in template.follows.get(state, ()))
                segments.append([{"text": t, "loss": loss} for t, loss in render_turn(role, text, template, controls)])
                state, position = role or "", position + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(positions, pa.int64()), pa.array(in_order, pa.bool_()),
                 pa.array(segments, pa.list_(SEGMENT))], names=["conv_id", "position", "in_order", "segments"])

    ordered = (
        turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.mapInArrow(
        run, "conv_id long, position long, in_order boolean, segments array<struct<text:string,loss:boolean>>")


class _Digest:
    """Running counts and digests of one conversation."""

    def __init__(self) -> None:
        self.turns = self.loss_chars = self.chars = 0
        self.ordered = True
        self.turn_hash, self.loss_hash = hashlib.sha256(), hashlib.sha256()

    def add(self, segments: list[dict], in_order: bool, template: Template) -> None:
        rendered = "".join(s["text"] for s in segments)
        role, text = read_turn(rendered, template)
        learned = "".join(unescape(s["text"]) for s in segments if s["loss"])
        self.turns += 1
        self.chars += len(rendered)
        self.loss_chars += len(learned)
        self.ordered &= in_order
        self.turn_hash.update(f"{role}\n{text}\n".encode())
        self.loss_hash.update(learned.encode())

    def row(self) -> tuple:
        return (self.turns, self.turn_hash.hexdigest(), self.loss_chars, self.loss_hash.hexdigest(), self.chars,
                self.ordered)


def digest_conversations(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """Format every conversation, read the result back, and return what was read as counts and digests.

    One row per ``conv_id``: ``n_turns``; ``turns_sha256`` of role, newline,
    text, newline of each turn; ``loss_chars`` and ``loss_sha256`` of the
    learned text without escapes; ``formatted_chars`` with marks and escapes;
    ``valid``, whether every turn was in order.  An empty table has no rows.
    """
    template = template or Template()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None

        def rows(done: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=names)

        for batch in batches:
            done = []
            columns = [batch.column(c).to_pylist() for c in ("conv_id", "segments", "in_order")]
            for conv, segments, in_order in zip(*columns):
                if digest is None or conv != current:
                    if digest is not None:
                        done.append((current, *digest.row()))
                    current, digest = conv, _Digest()
                digest.add(segments, in_order, template)
            if done:
                yield rows(done)
        if digest is not None:
            yield rows([(current, *digest.row())])

    return format_conversations(turns, template).mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long, valid boolean")
