"""Cheapest repair of the turn order of conversations.

A repaired conversation is empty, or an optional system turn and then user and
assistant turns by turns, ending with the assistant.  Which edits get there at
the lowest cost depends on turns that come much later, so several partial
repairs, the survivors, are carried along: the best one for each role that the
repaired text may have ended with.  They form a tree.  As soon as all
survivors share an edit it is final, written out and forgotten, so a task holds
only the stretch that is still open, and of that no texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What the repaired text ended with so far.
START, SYSTEM, USER, ASSISTANT = "start", "s", "u", "a"
# The roles that may follow, by their initials.
FOLLOWS = {START: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
COMPLETE = (START, ASSISTANT)
NAMES = {USER: "user", ASSISTANT: "assistant"}

INSERT, REROLE, DELETE, UNFINISHED = 3, 3, 4, 3
# From any state, what another one goes on to do can be matched for this much more at most:
# delete a system turn that the other keeps, and insert a turn.
CATCH_UP = DELETE + INSERT

SPACE = " \t\n\x0b\f\r"


class Edit:
    """A node of the tree: an edit, the one before it, and how many edits and survivors build on it."""

    __slots__ = ("kind", "position", "role", "cost", "before", "after", "held")

    def __init__(self, kind: str, position: int | None, role: str | None, cost: int, before: Edit | None) -> None:
        self.kind, self.position, self.role, self.cost, self.before = kind, position, role, cost, before
        self.after: list[Edit] = []
        self.held = 0
        if before is not None:
            before.after.append(self)
            before.held += 1

    def release(self) -> None:
        """One less builds on this edit; edits that nothing builds on leave the tree."""
        edit = self
        edit.held -= 1
        while not edit.held and edit.before is not None:
            before = edit.before
            before.after.remove(edit)
            before.held -= 1
            edit = before


def insertions(state: str) -> list[tuple[str, list[str]]]:
    """States within reach by inserting up to two turns, with the inserted roles; more only lead in a circle."""
    reached = [(state, [])]
    for _ in range(2):
        last, roles = reached[-1]
        role = ASSISTANT if last == USER else USER
        reached.append((role, [*roles, role]))
    return reached


INSERTIONS = {state: insertions(state) for state in FOLLOWS}


class Repair:
    """The open part of one conversation's repair.

    Of equally cheap repairs, the one whose edits spell the first string in
    ASCII order wins (Delete, Insert, Keep, Rerole).  Survivors are kept in the order of
    their complete strings.  As all have dealt with the same turns, none is the
    beginning of another, and so going on never changes that order.
    """

    def __init__(self) -> None:
        self.final = Edit("", None, None, 0, None)
        self.final.held = 1
        self.survivors: list[tuple[str, int, Edit]] = [(START, 0, self.final)]

    def add(self, position: int, initial: str, fault: str | None) -> list[Edit]:
        """Take the next turn, and return the edits that have become final."""
        found: dict[str, tuple] = {}

        def offer(state: str, cost: int, order: int, kinds: str, edits: tuple) -> None:
            if state not in found or (cost, order, kinds) < found[state][:3]:
                found[state] = cost, order, kinds, edits

        extra = UNFINISHED if fault == "truncated" else 0
        for order, (state, cost, edit) in enumerate(self.survivors):
            # Inserting before a deleted turn is never better than after it.
            offer(state, cost + DELETE, order, "D", (edit, [], ("D", None, DELETE)))
            if fault in ("blank", "duplicate"):
                continue
            for reached, inserted in INSERTIONS[state]:
                paid = cost + INSERT * len(inserted) + extra
                if initial and initial in FOLLOWS[reached]:
                    offer(initial, paid, order, "I" * len(inserted) + "K", (edit, inserted, ("K", None, extra)))
                role = ASSISTANT if reached == USER else USER
                offer(role, paid + REROLE, order, "I" * len(inserted) + "R", (edit, inserted, ("R", role, extra + REROLE)))
        return self._go_on(found, position)

    def finish(self) -> list[Edit]:
        """All edits still open, with the turns that have to be inserted at the end."""
        found = {}
        for order, (state, cost, edit) in enumerate(self.survivors):
            reached, inserted = next(x for x in INSERTIONS[state] if x[0] in COMPLETE)
            choice = cost + INSERT * len(inserted), order, "", (edit, inserted, None)
            if not found or choice[:2] < found[""][:2]:
                found[""] = choice
        return self._go_on(found, None)

    def _go_on(self, found: dict[str, tuple], position: int | None) -> list[Edit]:
        least = min(choice[0] for choice in found.values())
        kept = sorted((order, kinds, state, cost, edits) for state, (cost, order, kinds, edits) in found.items() if cost <= least + CATCH_UP)
        survivors = []
        for _, _, state, cost, (edit, inserted, last) in kept:
            for role in inserted:
                edit = Edit("I", None, NAMES[role], INSERT, edit)
            if last:
                kind, role, price = last
                edit = Edit(kind, position, NAMES.get(role), price, edit)
            edit.held += 1
            survivors.append((state, cost, edit))
        for _, _, edit in self.survivors:
            edit.release()
        self.survivors = survivors
        done = []
        while len(self.final.after) == 1 and self.final.held == 1:
            self.final = self.final.after[0]
            self.final.before = None
            done.append(self.final)
        return done


def mark_faults(turns: DataFrame) -> DataFrame:
    """Number each conversation's rows and name the first fault of each.

    Returns ``conv_id, turn, position, role, text, initial, fault, illegal``.
    Rows go by ``turn`` (null first), then role and text.  ``fault`` is 'blank'
    for texts without a visible character, 'duplicate' where an earlier row has
    the same role and text, 'truncated' where the last visible character is
    none of ``.!?``, else null.  ``illegal`` marks rows whose role may not follow the row before.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role",
                        F.coalesce("text", F.lit("")).alias("text"), F.substring("role", 1, 1).alias("initial"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    both = F.concat(F.lag("initial").over(order), F.col("initial"))
    numbered = rows.select("*", F.row_number().over(order).cast("long").alias("position"),
                           (F.lag(F.lit(True)).over(order) & ~F.coalesce(both.isin("su", "ua", "au"), F.lit(False))).alias("illegal"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    visible = F.rtrim("text", F.lit(SPACE))
    fault = F.when(visible == "", "blank").when(F.row_number().over(same) > 1, "duplicate").when(
        ~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated")
    return numbered.select("conv_id", "turn", "position", "role", "text", "initial", fault.alias("fault"),
                           F.coalesce("illegal", F.lit(False)).alias("illegal"))


EDITS = "conv_id long, place long, kind string, position long, new_role string, cost long"


def find_edits(marked: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation in order: ``conv_id, place, kind, position, new_role, cost``.

    ``kind`` is K, R, D or I for kept turns, those with a new role, deleted and inserted ones.
    """
    names, types = zip(*(column.split() for column in EDITS.split(", ")))
    types = [pa.string() if kind == "string" else pa.int64() for kind in types]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, repair, place, rows = None, None, 0, []

        def write(edits: list[Edit]) -> None:
            nonlocal place
            for edit in edits:
                rows.append((current, place, edit.kind, edit.position, edit.role, edit.cost))
                place += 1

        for batch in batches:
            for conv, position, initial, fault in zip(*(column.to_pylist() for column in batch.columns)):
                if repair is None or conv != current:
                    if repair:
                        write(repair.finish())
                    current, repair, place = conv, Repair(), 0
                write(repair.add(position, initial, fault))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                rows = []
        if repair:
            write(repair.finish())
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    small = marked.select("conv_id", "position", "initial", "fault")
    # A stated number of partitions, as Spark would merge these small rows into a few long tasks.
    tasks = int(marked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return small.repartition(tasks, "conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(run, EDITS)


def apply_edits(marked: DataFrame, edits: DataFrame) -> DataFrame:
    """``conv_id, place, kind, role, text, cost`` for every edit; rows of kind D are those that were removed."""
    texts = marked.select(F.col("conv_id").alias("of"), F.col("position").alias("at"), "role", "text")
    met = F.col("of").eqNullSafe(F.col("conv_id")) & (F.col("at") == F.col("position"))
    return edits.join(texts, met, "left").select(
        "conv_id", "place", "kind", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "cost")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repaired conversations at the lowest cost: ``conv_id, place, kind, role, text, cost``.

    ``turns`` has ``conv_id, turn, role, text``; further columns are ignored.
    Keeping a turn is free, a new role costs 3, deleting 4 and inserting a turn
    without text 3; a truncated text that stays costs 3.  Blank texts (null
    ones too) and duplicates are always deleted.  A role counts by its
    initial; turns with another one than s, u or a, or a null role, can't be
    kept as they are.  A null ``conv_id`` is a conversation of its own, and an empty table has no rows.

    The order of turns can only be followed from start to end, so one task
    goes through a conversation's roles and faults; its texts stay distributed.
    """
    marked = mark_faults(turns).checkpoint()
    return apply_edits(marked, find_edits(marked))


def _repaired_digests(edits: DataFrame) -> DataFrame:
    """Per conversation the kinds of its edits as one string, and the SHA-256 of its repaired ``role:text`` lines."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, kinds, digest, empty, rows = None, None, None, True, []
        for batch in batches:
            for conv, kind, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if kinds is None or conv != current:
                    if kinds:
                        rows.append((current, "".join(kinds), digest.hexdigest()))
                    current, kinds, digest, empty = conv, [], hashlib.sha256(), True
                kinds.append(kind)
                if kind != "D":
                    digest.update(("" if empty else "\n").encode() + f"{role}:{text}".encode())
                    empty = False
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["of", "audit", "repaired_sha256"])
                rows = []
        if kinds:
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(
                (current, "".join(kinds), digest.hexdigest()), (pa.int64(), pa.string(), pa.string()))], names=["of", "audit", "repaired_sha256"])

    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "kind", "role", "text")
    return ordered.mapInArrow(run, "of long, audit string, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults and repair of every conversation.

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the first
    and the last; how many rows are ``blank``, ``duplicate``, ``truncated`` and
    follow a role that they may not (``illegal``); the repair's ``cost``; the
    initials of its edits (``audit``); and ``repaired_sha256`` of the repaired turns as ``role:text`` lines.
    """
    marked = mark_faults(turns).checkpoint()

    def count(condition: Column, name: str) -> Column:
        return F.count_if(condition).alias(name)

    faults = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[count(F.col("fault") == fault, fault) for fault in ("blank", "duplicate", "truncated")], count(F.col("illegal"), "illegal"))
    edits = find_edits(marked).checkpoint()
    costs = edits.groupBy(F.col("conv_id").alias("paid_by")).agg(F.sum("cost").alias("cost"))
    return faults.join(costs, F.col("conv_id").eqNullSafe(F.col("paid_by"))).join(
        _repaired_digests(apply_edits(marked, edits)), F.col("conv_id").eqNullSafe(F.col("of"))).drop("paid_by", "of")
