"""The cheapest edits that give damaged conversations their alternating structure back.

A sound conversation is empty, or an optional system turn and then pairs of a user and an assistant
turn. Rows stream through each task sorted by conversation and from the last turn to the first. What
the rest of a conversation costs from each of four structural states is carried from batch to batch,
with one small number per row that says which edit is best; a giant conversation's numbers go to files.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .shared_files import create, kept, opened, removed

SPACES = " \t\n\x0b\f\r"
#: Costs of the edits; keeping or relabelling a truncated turn adds one.
DELETE, INSERT, RELABEL, TRUNCATED = 3, 2, 2, 1
#: Best edits of a conversation held in memory, two bytes each.
HELD_EDITS = 1 << 22

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
EXPECTED = ("user", "user", "assistant", "user")
AFTER = (2, 2, 3, 2)
NEVER = 1 << 30
FAULTS = ("", "blank", "duplicate", "truncated")
INITIALS = "sua"
#: Neighbours that may stand: system and user, user and assistant, assistant and user.
FOLLOWING = {(0, 1), (1, 2), (2, 1)}

PLANS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
_plans = pa.schema([(x.split()[0], pa.int64() if x.endswith("long") else pa.string()) for x in PLANS.split(", ")])
TURNS = "conv_id long, place long, role string, text string, edit string"
_turns = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])


def _follow(state: int, initial: str) -> int | None:
    """The state after a kept turn, None where it may not stand."""
    if state == 0 and initial == "s":
        return 1
    return AFTER[state] if initial and initial == EXPECTED[state][0] else None


class Steps:
    """Best edits by what follows: a table that fills as new cases turn up.

    Costs are kept relative to the least one, so few cases exist, however long conversations are.
    """

    END = (0, 2 * INSERT, INSERT, 0)

    def __init__(self):
        self.known: dict = {}
        self.edits: list[tuple] = []

    def before(self, costs: tuple, kind: int) -> tuple[tuple, int, int]:
        """(costs from each state before a row of ``kind``, what was taken off them, number of its best edits)."""
        found = self.known.get((costs, kind))
        if found is None:
            found = self.known[costs, kind] = self._solve(costs, *divmod(kind, 4))
        return found

    def _solve(self, costs: tuple, fault: int, initial: int) -> tuple[tuple, int, int]:
        initial = (INITIALS + " ")[initial]
        extra = TRUNCATED if FAULTS[fault] == "truncated" else 0
        ways = []
        for state in range(4):
            way = {"D": (DELETE + costs[state], state)}
            if FAULTS[fault] in ("", "truncated"):
                way["R"] = (RELABEL + extra + costs[AFTER[state]], AFTER[state])
                if (after := _follow(state, initial)) is not None:
                    way["K"] = (extra + costs[after], after)
            ways.append(way)
        direct = [min(way.values())[0] for way in ways]
        total = [0, 0, min(direct[2], INSERT + direct[3]), min(direct[3], INSERT + direct[2])]
        total[:2] = (min(direct[state], INSERT + total[2]) for state in (0, 1))
        best = []
        for state, way in enumerate(ways):
            way["I"] = (INSERT + total[AFTER[state]], AFTER[state])
            letter = min(x for x, (cost, _) in way.items() if cost == total[state])
            best.append((letter, way[letter][1]))
        least, best = min(total), tuple(best)
        if best not in self.edits:
            self.edits.append(best)
        return tuple(x - least for x in total), least, self.edits.index(best)


class _Held:
    """Numbers that are read back in the opposite order, in files beyond a limit."""

    def __init__(self, folder: str, limit: int):
        self.folder, self.limit, self.now, self.files = folder, limit, array("H"), []

    def append(self, number: int) -> None:
        if len(self.now) >= self.limit:
            name, out = create(self.folder, ".edits")
            with out:
                out.write(self.now.tobytes())
            self.files.append(name)
            self.now = array("H")
        self.now.append(number)

    def backwards(self) -> Iterator[int]:
        yield from reversed(self.now)
        for name in reversed(self.files):
            with opened(name) as source:
                self.now = array("H", source.read())
            yield from reversed(self.now)
            removed(name)


def _audit(steps: Steps, held: _Held) -> str:
    """The letters of all edits from the first row on."""
    letters, state = bytearray(), 0
    for number in held.backwards():
        letter = "I"
        while letter == "I":
            letter, state = steps.edits[number][state]
            letters += letter.encode()
    letters += b"I" * (Steps.END[state] // INSERT)
    return letters.decode()


def _visible(text: Column) -> Column:
    """A text without the white space that it ends with."""
    return F.rtrim(text, F.lit(SPACES))


def _filled(rows: DataFrame) -> DataFrame:
    """conv_id, turn, role and text, null roles and texts as empty ones, and ``start`` and ``digest``, by which equal turns stand."""
    filled = rows.select("conv_id", "turn", *(F.coalesce(x, F.lit("")).alias(x) for x in ("role", "text")))
    return filled.withColumns({"start": F.left("text", F.lit(32)), "digest": F.xxhash64("text")})


ORDER = ("turn", "role", "start", "digest")


def plan_repairs(conversations: DataFrame, folder: str, held_edits: int = HELD_EDITS) -> DataFrame:
    """Per conversation of rows (conv_id, turn, role, text): its faults, and the cost and edits of the cheapest repair.

    Rows stand by turn, nulls first; equal turns by role and text. A row's first fault counts: blank, a
    duplicate of an earlier row's role and text, or truncated (its last visible character ends no sentence).
    ``gaps`` are turn numbers that no row has, ``illegal`` neighbours whose roles may not follow each other.
    ``audit`` has a letter per edit: K keep, R relabel as user or assistant, D delete (blank and duplicate
    rows always), I insert an empty turn; of equally cheap repairs the first by alphabet. Null roles and
    texts are empty ones; rows without an id are one conversation; other columns play no part. Rows are
    sorted without their texts, and of a conversation only its audit must fit into memory.
    """
    visible = _visible(F.col("text"))
    initial = F.instr(F.lit(INITIALS), F.left("role", F.lit(1)))
    narrow = _filled(conversations).select(
        "conv_id", *ORDER, F.hash("text").alias("check"), (visible == "").alias("blank"),
        (~F.right(visible, F.lit(1)).isin(*".!?")).alias("truncated"),
        F.when((F.col("role") == "") | (initial == 0), 3).otherwise(initial - 1).alias("initial"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "digest", "check").orderBy("turn"))
    fault = F.when(F.col("blank"), 1).when(F.col("copy") > 1, 2).when(F.col("truncated"), 3).otherwise(0)
    rows = narrow.repartition("conv_id").withColumn("copy", copy).withColumn("kind", fault * 4 + F.col("initial"))
    last_first = ["conv_id", *(F.col(x).desc() for x in (*ORDER, "copy"))]

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = Steps()
        rows = (row for b in batches for row in zip(*(b.column(i).to_pylist() for i in range(3))))
        found = []
        for key, turns in groupby(rows, itemgetter(0)):
            found.append(_plan(steps, key, turns, _Held(folder, held_edits)))
            if len(found) >= 1000 or len(found[-1]["audit"]) > 1 << 16:
                yield pa.RecordBatch.from_pylist(found, _plans)
                found = []
        if found:
            yield pa.RecordBatch.from_pylist(found, _plans)

    return rows.sortWithinPartitions(*last_first).select("conv_id", "turn", "kind").mapInArrow(plan, PLANS)


def _plan(steps: Steps, key: int | None, turns: Iterator[tuple], held: _Held) -> dict:
    """One conversation's row of ``PLANS`` from its (id, turn, kind), the last one first."""
    counts, costs, paid = [0] * 4, steps.END, 0
    highest = lowest = later = None
    numbers = illegal = 0
    for _, turn, kind in turns:
        costs, least, best = steps.before(costs, kind)
        paid += least
        held.append(best)
        fault, initial = divmod(kind, 4)
        counts[fault] += 1
        illegal += later is not None and (initial, later) not in FOLLOWING
        later = initial
        if turn is not None and turn != lowest:
            highest = turn if highest is None else highest
            lowest, numbers = turn, numbers + 1
    return {"conv_id": key, "gaps": highest - lowest + 1 - numbers if numbers else 0, "blank": counts[1],
            "duplicate": counts[2], "truncated": counts[3], "illegal": illegal, "cost": paid + costs[0],
            "audit": _audit(steps, held)}


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, role, text, letter) of every edit; a first one without a letter starts each conversation."""
    key, letters, place, state = None, "", 0, 0

    def inserted() -> Iterator[tuple]:
        nonlocal place, state
        while letters[place:place + 1] == "I":
            yield key, EXPECTED[state], "", "I"
            place, state = place + 1, AFTER[state]

    for batch in batches:
        for conversation, audit, role, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if audit is not None:
                yield from inserted()
                key, letters, place, state = conversation, audit, 0, 0
                yield key, None, None, None
                continue
            yield from inserted()
            letter, place = letters[place], place + 1
            if letter == "D":
                yield key, role, text, letter
                continue
            role = EXPECTED[state] if letter == "R" else role
            state = _follow(state, role[0])
            yield key, role, text, letter
    yield from inserted()


def _with_plans(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """Every conversation's audit, then its rows in order, each conversation in one task."""
    rows = _filled(conversations).withColumn("audit", F.lit(None).cast("string"))
    heads = plans.select("conv_id", "audit")
    return (rows.unionByName(heads, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER).select("conv_id", "audit", "role", "text"))


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns (conv_id, place, role, text, edit) that ``plans``, made for these rows, leaves or adds."""

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, place = [], 0, 0
        for key, role, text, letter in _edited(batches):
            if letter is None:
                place = 0
            elif letter != "D":
                held.append({"conv_id": key, "place": place, "role": role, "text": text, "edit": letter})
                place, size = place + 1, size + len(text)
            if len(held) >= 1000 or size >= 1 << 22:
                yield pa.RecordBatch.from_pylist(held, _turns)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, _turns)

    return _with_plans(conversations, plans).mapInArrow(repair, TURNS)


def repaired_digests(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): the digest of each repaired conversation's ``role:text``, joined by line breaks."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sums, said, between = [], [], None, b""
        for key, role, text, letter in _edited(batches):
            if letter is None:
                if said:
                    sums.append(said.hexdigest())
                if len(keys) >= 1000:
                    yield pa.record_batch({"conv_id": pa.array(keys, pa.int64()), "repaired_sha256": sums})
                    keys, sums = [], []
                keys.append(key)
                said, between = hashlib.sha256(), b""
            elif letter != "D":
                said.update(between + f"{role}:{text}".encode())
                between = b"\n"
        if said:
            yield pa.record_batch({"conv_id": pa.array(keys, pa.int64()), "repaired_sha256": [*sums, said.hexdigest()]})

    return _with_plans(conversations, plans).mapInArrow(digest, "conv_id long, repaired_sha256 string")


def repair_report(conversations: DataFrame, folder: str) -> DataFrame:
    """``plan_repairs`` with the digest of what each conversation becomes."""
    plans = kept(plan_repairs(conversations, folder), f"{folder}/plans")
    digests = repaired_digests(conversations, plans).withColumnRenamed("conv_id", "repaired")
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired"))).drop("repaired")
