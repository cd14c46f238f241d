"""Repair of conversations whose turns are blank, repeated, cut short or out of order.

A conversation is an optional system turn and then pairs of a user's and an assistant's turn. The
cheapest edits that lead there are found turn by turn: for each place in that pattern the best edits
so far are kept as a linked path, which shares its beginning with the others. Of equally cheap paths
the first by alphabet wins. To compare two, their ancestors 1, 2, 4 ... edits back and a rolling
hash of the edits lead to the first edit in which they differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
RENAME, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3  # costs; keeping a finished turn is free
BASE, MODULUS = 1_000_003, (1 << 61) - 1
# Places in the pattern: at the start, after a system, a user's and an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
EXPECTED = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
LEGAL = {"su", "ua", "au"}
FLUSH = 4096


class Path:
    """The last of a row of edits. ``back[k]`` is the edit 2^k before it."""

    __slots__ = ("edit", "depth", "hash", "back")

    def __init__(self, before: Path | None, edit: str = ""):
        self.edit = edit
        self.depth = before.depth + 1 if before else 0
        self.hash = (before.hash * BASE + ord(edit)) % MODULUS if before else 0
        self.back = [before] if before else []
        while before and len(before.back) >= len(self.back):
            before = before.back[len(self.back) - 1]
            self.back.append(before)

    def at(self, depth: int) -> Path:
        """The edit at ``depth`` on the way here."""
        path = self
        while path.depth > depth:
            path = path.back[(path.depth - depth).bit_length() - 1]
        return path

    def edits(self, above: int = 0) -> str:
        """All edits after depth ``above``."""
        found, path = [], self
        while path.depth > above:
            found.append(path.edit)
            path = path.back[0]
        return "".join(reversed(found))


def _same(a: Path, b: Path) -> bool:
    """Whether two paths of one length are equal. Equal hashes are checked edit by edit, up to where the paths join."""
    if a.hash != b.hash:
        return False
    while a is not b and a.depth:
        if a.edit != b.edit:
            return False
        a, b = a.back[0], b.back[0]
    return True


def before(a: Path, b: Path) -> bool:
    """Whether ``a`` comes before ``b`` by alphabet."""
    shorter = min(a.depth, b.depth)
    x, y = a.at(shorter), b.at(shorter)
    if _same(x, y):
        return a.depth < b.depth
    for k in reversed(range(len(x.back))):
        if k < len(x.back) and not _same(x.back[k], y.back[k]):
            x, y = x.back[k], y.back[k]
    return x.edit < y.edit


class Repair:
    """The cheapest edits for the turns seen so far, per place in the pattern."""

    def __init__(self) -> None:
        self.best: dict[int, tuple[int, Path]] = {START: (0, Path(None))}

    def _offer(self, best: dict, place: int, cost: int, path: Path, edit: str) -> None:
        known = best.get(place)
        if known is None or cost < known[0]:
            best[place] = cost, Path(path, edit)
        elif cost == known[0] and before(new := Path(path, edit), known[1]):
            best[place] = cost, new

    def _insert(self) -> None:
        """A missing turn may be put in anywhere: first a user's, then the answer."""
        for role, places in (("u", (START, SYSTEM, ASSISTANT)), ("a", (USER,))):
            for place, (cost, path) in [(p, self.best[p]) for p in places if p in self.best]:
                self._offer(self.best, FOLLOWS[place][role], cost + INSERT, path, "I")

    def add(self, initial: str, unusable: bool, unfinished: bool) -> None:
        self._insert()
        best: dict[int, tuple[int, Path]] = {}
        for place, (cost, path) in self.best.items():
            self._offer(best, place, cost + DELETE, path, "D")
            if unusable:
                continue
            stays = cost + (UNFINISHED if unfinished else 0)
            if initial in FOLLOWS[place]:
                self._offer(best, FOLLOWS[place][initial], stays, path, "K")
            self._offer(best, FOLLOWS[place][EXPECTED[place][0]], stays + RENAME, path, "R")
        # From any place two inserted turns and a deleted one lead to what is possible from any other,
        # so a path that costs more than that above the cheapest can't win any more.
        bound = min(cost for cost, _ in best.values()) + 2 * INSERT + DELETE
        self.best = {place: known for place, known in best.items() if known[0] <= bound}

    def settled(self) -> str:
        """Takes off and returns the edits that all paths share, so that memory stays bounded."""
        paths = [path for _, path in self.best.values()]
        low, high = 0, min(p.depth for p in paths)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len({id(p.at(middle)) for p in paths}) == 1 else (low, middle - 1)
        shared = paths[0].at(low).edits()
        if shared:
            for place, (cost, path) in self.best.items():
                rest = Path(None)
                for edit in path.edits(low):
                    rest = Path(rest, edit)
                self.best[place] = cost, rest
        return shared

    def finish(self) -> str:
        self._insert()
        ends = [self.best[p] for p in (START, ASSISTANT) if p in self.best]
        chosen = ends[0]
        for end in ends[1:]:
            if end[0] < chosen[0] or end[0] == chosen[0] and before(end[1], chosen[1]):
                chosen = end
        return chosen[1].edits()


def cheapest_edits(turns: list[tuple[str, bool, bool]]) -> str:
    """The edits for turns given as initial of the role, whether it must go, and whether it is cut short."""
    repair = Repair()
    for turn in turns:
        repair.add(*turn)
    return repair.finish()


class _Applied:
    """One conversation's edits, carried out as soon as they are certain."""

    def __init__(self, conv_id) -> None:
        self.conv_id, self.repair, self.waiting, self.patience = conv_id, Repair(), [], FLUSH
        self.done, self.place, self.initial = 0, START, None

    def add(self, turn, role: str, text: str, fault: str | None) -> list[tuple]:
        jump = self.initial is not None and self.initial + role[:1] not in LEGAL
        self.initial = role[:1]
        self.waiting.append((turn, role, text, fault, jump))
        self.repair.add(role[:1], fault in ("blank", "duplicate"), fault == "truncated")
        if len(self.waiting) < self.patience:
            return []
        rows = self.apply(self.repair.settled())
        self.patience = max(FLUSH, 2 * len(self.waiting))
        return rows

    def finish(self) -> list[tuple]:
        return self.apply(self.repair.finish())

    def apply(self, edits: str) -> list[tuple]:
        rows, used = [], 0
        for edit in edits:
            if edit == "I":
                turn, role, text, fault, jump, cost = None, None, "", None, False, INSERT
            else:
                turn, role, text, fault, jump = self.waiting[used]
                used += 1
                cost = DELETE if edit == "D" else (UNFINISHED if fault == "truncated" else 0) + (RENAME if edit == "R" else 0)
            if edit in "IR":
                role = EXPECTED[self.place]
            if edit != "D":
                self.place = FOLLOWS[self.place][role[0]]
            rows.append((self.conv_id, self.done, edit, cost, fault, jump, turn, role, text))
            self.done += 1
        del self.waiting[:used]
        return rows


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that make every conversation well-formed at the least cost, one row per edit.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Roles count by
    their first letter. Returns ``conv_id``; ``place`` (of the edit, from 0); ``edit``: K keeps a turn, R
    gives it the role that is due, D deletes it and I puts in an empty one; ``cost``; ``fault`` of the turn:
    ``blank``, ``duplicate`` (role and text stand earlier in the conversation), ``truncated`` (no ``.``, ``!`` or
    ``?`` at the end) or null; ``jump``, whether its role can't follow the one before; and ``turn``, ``role``
    and ``text`` after the edit. The rows without D are the repaired conversation.

    Turns are read by number, nulls first, then by role and text. Null roles and texts count as one
    space, so such texts are blank. Rows with a null ``conv_id`` are one conversation. Repeated rows are
    duplicates. An empty table has no edits. Blank and duplicate turns are always deleted.

    A task streams its conversations in order and keeps only turns whose edit isn't certain yet, so a
    conversation may have any length. One conversation is one task's work."""
    kinds = {f.name: f.dataType.simpleString() for f in turns.schema.fields}
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]).repartition("conv_id")
    end = F.rtrim("text", F.lit(BLANKS))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (F.when(end == "", "blank").when(earlier, "duplicate")
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
    ordered = rows.withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text", F.col("fault").isNotNull())
    names = ["conv_id", "place", "edit", "cost", "fault", "jump", "turn", "role", "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, schema = None, None

        def packed(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), schema)], names)

        for batch in batches:
            schema = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.bool_(),
                      batch.schema.field("turn").type, pa.string(), pa.string()]
            found = []
            for conv_id, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or conv_id != current.conv_id:
                    found += current.finish() if current else []
                    current = _Applied(conv_id)
                found += current.add(turn, role, text, fault)
            if found:
                yield packed(found)
        if current and (found := current.finish()):
            yield packed(found)

    return ordered.mapInArrow(run, f"conv_id {kinds['conv_id']}, place bigint, edit string, cost bigint, fault string, jump boolean, "
                                   f"turn {kinds['turn']}, role string, text string")
