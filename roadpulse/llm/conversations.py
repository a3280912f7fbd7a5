"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A repaired conversation may begin with a system message; then user and assistant take
turns, and the assistant has the last word. The cheapest edits that lead there are found
by dynamic programming. Among equally cheap ones the least by its letters is chosen:
edits are ranked by the letters of paths of one, two, four and more edits, and the ranks
pick the path.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.storage import map_arrow

#: Delete a turn, insert an empty one, keep one, or give one the other role.
DELETE, INSERT, KEEP, REROLE = b"DIKR"
#: What an edit costs. A turn that is cut off costs CUT_OFF more unless it is deleted.
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
CUT_OFF = 1
#: Turns that are solved together, but for longer conversations. Each takes about 1 KB of memory meanwhile.
TURNS = 20_000
FAULTS = ("blank", "duplicate", "truncated")
_NEVER = 1 << 40
# States of a repaired conversation by its last turn: none yet, system, user, assistant.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The state after another user or assistant turn, by the state before.
_THEN = np.array([_USER, _USER, _ASSISTANT, _USER])
#: The state after keeping a turn of role none, system, user or assistant (rows), or -1.
_KEPT = np.array([[-1, -1, -1, -1], [_SYSTEM, -1, -1, -1], [_USER, _USER, -1, _USER], [-1, -1, _ASSISTANT, -1]])
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
_COLUMNS = ["turn", "was", "fault", "edit", "role", "text"]
_SUMMARY = ["gaps", *FAULTS, "illegal", "cost", "audit", "repaired_sha256"]


def _arcs(roles: np.ndarray, bad: np.ndarray, cut: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """The edits on cheapest paths: node before, letter, node after; and the cost from each node.

    A node is a conversation's state before one of its turns or after the last. The
    nodes of conversation c begin at 4 times (its first turn + c); the last node of all is the end.
    """
    firsts = np.concatenate(([0], np.cumsum(lengths)))[:-1]
    bases = firsts + np.arange(len(lengths))
    places = int(lengths.sum()) + len(lengths)
    cost = np.full((places, 4), _NEVER, np.int64)
    order = np.argsort(-lengths, kind="stable")
    ends, lasts, left = (bases + lengths)[order], (firsts + lengths)[order], lengths[order]
    for back in range(int(left[0]) + 1 if len(left) else 0):
        n = int(np.searchsorted(-left, -back, "right"))  # conversations with so many turns
        at = ends[:n] - back
        if back:
            turn, after = lasts[:n] - back, cost[at + 1]
            best = after + COSTS[DELETE]
            other = np.minimum(after[:, _THEN] + COSTS[REROLE], np.where(_KEPT[roles[turn]] >= 0, np.take_along_axis(after, _KEPT[roles[turn]], 1) + COSTS[KEEP], _NEVER))
            best = np.where(bad[turn, None], best, np.minimum(best, other + CUT_OFF * cut[turn, None]))
        else:
            best = np.tile(np.array([0, _NEVER, _NEVER, 0]), (n, 1))
        # Two inserted turns in a row lead back to the same state, so one more step is enough.
        best[:, _USER : _ASSISTANT + 1] = np.minimum(best[:, _USER : _ASSISTANT + 1], best[:, [_ASSISTANT, _USER]] + COSTS[INSERT])
        best[:, : _SYSTEM + 1] = np.minimum(best[:, : _SYSTEM + 1], best[:, [_USER]] + COSTS[INSERT])
        cost[at] = best

    is_last = np.zeros(places, bool)
    is_last[bases + lengths] = True
    turns = np.flatnonzero(~is_last)
    node = np.arange(4 * places).reshape(places, 4)
    paid, end = cost.ravel(), 4 * places
    found = [(node[is_last][:, [_NONE, _ASSISTANT]].ravel(), 0, np.full(2 * int(is_last.sum()), end))]

    def add(before, letter, after, price):
        good = (after >= 0) & (paid[before] == paid[after] + price) & (paid[before] < _NEVER)
        found.append((before[good], letter, after[good]))

    here, after, price = node[turns], node[turns + 1], CUT_OFF * cut[:, None]
    add(here, DELETE, after, COSTS[DELETE])
    add(node, INSERT, node[:, _THEN], COSTS[INSERT])
    kept = _KEPT[roles]
    add(here, KEEP, np.where((kept >= 0) & ~bad[:, None], after[:, :1] + kept, -1), price + COSTS[KEEP])
    add(here, REROLE, np.where(bad[:, None], -1, after[:, _THEN]), price + COSTS[REROLE])
    before = np.concatenate([f[0] for f in found])
    letter = np.concatenate([np.full(len(f[0]), f[1]) for f in found])
    target = np.concatenate([f[2] for f in found])
    order = np.argsort(before, kind="stable")
    return before[order], letter[order], target[order], np.append(paid, 0), 4 * bases


def _least(before: np.ndarray, letter: np.ndarray, after: np.ndarray, nodes: int) -> np.ndarray:
    """For each node, the edit that begins the path whose letters are least.

    Edits are ranked by the letters of the least path that begins with them, at first of
    one edit, then of twice as many each round. From one state no two edits of a letter
    lead to different states, so equal letters mean the same path.
    """
    starts = np.flatnonzero(np.diff(before, prepend=-1))
    rank, to = letter, after
    while True:
        lowest = np.zeros(nodes, np.int64)  # nothing follows the end, which sorts first
        lowest[before[starts]] = np.minimum.reduceat(rank, starts)
        best = np.full(nodes, -1)
        winners = np.flatnonzero(rank == lowest[before])
        best[before[winners[::-1]]] = winners[::-1]
        if (to == nodes - 1).all():
            return best
        # The second half of a path is the least one from where the first half ends.
        _, rank = np.unique(rank * (lowest.max() + 1) + lowest[to], return_inverse=True)
        rank, to = rank + 1, np.where(best[to] >= 0, to[best[to]], nodes - 1)


def cheapest_edits(roles: np.ndarray, bad: np.ndarray, cut: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    """The letters of the cheapest edits of conversations that lie one after another, of equals the least.

    For each turn: its role (0 unknown, 1 system, 2 user, 3 assistant), whether it must go and
    whether it is cut off; `lengths` has the number of turns of each conversation.
    """
    before, letter, after, cost, at = _arcs(roles, bad, cut, lengths)
    best = _least(before, letter, after, len(cost))
    end = len(cost) - 1
    # Pointers over 1, 2, 4, ... edits of the chosen paths, then every edit between those known.
    step = np.where(best >= 0, after[best], end)
    jumps = [step]
    while (jumps[-1][at] != end).any():
        jumps.append(jumps[-1][jumps[-1]])
    path, place, owner = at, np.zeros(len(at), np.int64), np.arange(len(at))
    for k in range(len(jumps) - 1, -1, -1):
        further = jumps[k][path]
        more = further != end
        path, place, owner = np.append(path, further[more]), np.append(place, place[more] + (1 << k)), np.append(owner, owner[more])
    order = np.lexsort((place, owner))
    letters = letter[best[path[order]]].astype(np.uint8)
    bounds = np.searchsorted(owner[order], np.arange(len(at) + 1)).tolist()
    return [letters[a : b - 1].tobytes() for a, b in zip(bounds, bounds[1:])]  # the last step only ends


def _solved(turns: list[tuple[np.ndarray, ...]]) -> list[bytes]:
    """The edits of whole conversations, from parts of: where one begins, role codes, fault codes."""
    new, roles, faults = (np.concatenate(c) for c in zip(*turns, strict=True))
    starts = np.flatnonzero(new)
    return cheapest_edits(roles, (faults == 1) | (faults == 2), faults == 3, np.diff(np.append(starts, len(new))))


def _all_edits(batches: Iterator[pa.RecordBatch], rest: list[pa.RecordBatch]) -> Iterator[bytes]:
    """The edits of every conversation, from the rows without texts; the first rows with texts go to `rest`."""
    waiting, held, last = [], 0, object()
    for batch in batches:
        n = int(np.count_nonzero(~batch["with_text"].to_numpy(zero_copy_only=False)))
        if n:
            ids = batch["conv_id"].slice(0, n).to_pylist()
            new = np.array([a != b for a, b in zip([last, *ids], ids, strict=False)])
            columns, last = (new, batch["role_code"].to_numpy()[:n], batch["fault_code"].to_numpy()[:n]), ids[-1]
            if held >= TURNS and new.any():
                at = int(new.argmax())
                yield from _solved([*waiting, tuple(c[:at] for c in columns)])
                waiting, held, columns = [], 0, tuple(c[at:] for c in columns)
            waiting.append(columns)
            held += n
        if n < batch.num_rows:
            rest.append(batch.slice(n))
            break
    if waiting:
        yield from _solved(waiting)


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches, rest = iter(batches), []
    audits = iter(list(_all_edits(batches, rest)))
    conv_id, audit, at, state, rows, kind = object(), b"", 0, _NONE, [], None

    def insert() -> None:
        """Add the empty turns that come before the next turn of the conversation."""
        nonlocal at, state
        while at < len(audit) and audit[at] == INSERT:
            state, at = int(_THEN[state]), at + 1
            rows.append((conv_id, None, None, None, "I", _ROLE[state], ""))

    def made() -> pa.RecordBatch:
        types = [kind, pa.int64(), *[pa.string()] * 5]
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["conv_id", *_COLUMNS])

    for batch in itertools.chain(rest, batches):
        rows, kind = [], batch["conv_id"].type
        for own_id, turn, role, text, code, fault in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "role_code", "fault")), strict=True):
            if own_id != conv_id:
                insert()
                conv_id, audit, at, state = own_id, next(audits), 0, _NONE
            insert()
            edit, new, at = audit[at], role, at + 1
            if edit == KEEP:
                state = int(_KEPT[code][state])
            elif edit == REROLE:
                state = int(_THEN[state])
                new = _ROLE[state]
            rows.append((conv_id, turn, role, fault, chr(edit), new, text))
        yield made()
    rows = []
    insert()
    if rows:
        yield made()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find and apply the cheapest edits that repair each conversation of `turns` (conv_id, turn, role, text).

    Turns are taken by turn (nulls first), then by role and text. The first of these faults
    is named: "blank" (null text, or only white space), "duplicate" (the conversation has
    had the same role and text before), "truncated" (the text does not end in one of .!?).
    Blank and duplicate turns go. Roles count by their first letter: s, u or a.

    Returns a row for each edit: conv_id, turn, was (the role so far), fault, edit (K kept, R
    given the other role, D deleted, I inserted), role and text. Rows with edit D are not
    part of the repaired conversation; inserted rows have no turn and an empty text. A
    conversation's rows lie in one partition, together and in order. Rows without a conv_id
    are one conversation. Other columns are ignored. An empty table gives no rows.

    A task first reads the roles and faults of its conversations and finds their edits, then
    passes their texts through, so that no conversation's texts are held together.
    """
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    seen = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    fault = F.when(text == "", 1).when(F.row_number().over(seen) > 1, 2).when(~F.right(text, F.lit(1)).isin(*".!?"), 3).otherwise(0)
    first = F.substring("role", 1, 1)
    role = F.when(first == "s", _SYSTEM).when(first == "u", _USER).when(first == "a", _ASSISTANT).otherwise(_NONE)
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    rows = turns.select("conv_id", F.col("turn").cast("long"), "role", "text")
    rows = rows.withColumn("fault_code", fault).withColumn("role_code", role).withColumn("place", place)
    rows = rows.withColumn("fault", F.element_at(F.array(F.lit(None), *map(F.lit, FAULTS)), F.col("fault_code") + 1))
    both = rows.withColumn("with_text", F.explode(F.array(F.lit(False), F.lit(True))))
    with_text = [F.when(F.col("with_text"), F.col(c)).alias(c) for c in ("turn", "role", "text", "fault")]
    ordered = both.select("conv_id", "with_text", "place", "role_code", "fault_code", *with_text).sortWithinPartitions("with_text", "conv_id", "place")
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    return map_arrow(ordered, _repaired, f"conv_id {conv_type}, turn long, {', '.join(f'{c} string' for c in _COLUMNS[1:])}")


class _Summary:
    """Counts of one conversation's faults, and the hash of its repaired text, row by row."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.seen, self.last_turn, self.first_turn = conv_id, 0, 0, None, None
        self.counts, self.illegal, self.before, self.cost, self.edits = dict.fromkeys(FAULTS, 0), 0, None, 0, []
        self.digest, self.any = hashlib.sha256(), False

    def add(self, turn, was, fault, edit, role, text) -> None:
        self.edits.append(edit)
        self.cost += COSTS[ord(edit)] + (CUT_OFF if fault == "truncated" and edit != "D" else 0)
        if edit != "I":
            first = (was or " ")[:1]
            self.illegal += self.before is not None and self.before + first not in ("su", "ua", "au")
            self.before = first
            if fault:
                self.counts[fault] += 1
            if turn is not None and turn != self.last_turn:  # turns come in order
                self.first_turn = turn if self.first_turn is None else self.first_turn
                self.last_turn, self.seen = turn, self.seen + 1
        if edit != "D":
            self.digest.update((("\n" if self.any else "") + f"{role}:{text}").encode())
            self.any = True

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.seen if self.seen else 0
        return self.conv_id, gaps, *self.counts.values(), self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest()


def _summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    open_, kind = None, None

    def made(rows: list[tuple]) -> pa.RecordBatch:
        types = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names=["conv_id", *_SUMMARY])

    for batch in batches:
        rows, kind = [], batch["conv_id"].type
        for conv_id, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if open_ is None or conv_id != open_.conv_id:
                rows += [open_.row()] if open_ else []
                open_ = _Summary(conv_id)
            open_.add(*row)
        yield made(rows)
    if open_:
        yield made([open_.row()])


def repair_summary(repaired: DataFrame) -> DataFrame:
    """One row for each conversation that `repair_conversations` returned, which must not be dealt anew.

    Returns conv_id; gaps (turn numbers missing between the first and the last); blank,
    duplicate and truncated turns; illegal (neighbours whose roles may not follow each
    other); cost; audit (the edits' letters); and repaired_sha256, the hash of the repaired
    turns as `role:text`, joined by line ends.
    """
    conv_type = repaired.schema["conv_id"].dataType.simpleString()
    return map_arrow(repaired, _summaries, f"conv_id {conv_type}, {', '.join(f'{c} long' for c in _SUMMARY[:6])}, audit string, repaired_sha256 string")
