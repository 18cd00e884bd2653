"""Repair conversations so that user and assistant take turns.

A good conversation is empty or has an optional system turn, then pairs of a user's and
an assistant's turn.  Edits lead there at the least cost: ``K`` keeps a turn, ``R``
gives it to the speaker whose turn it is (3), ``D`` deletes it (4) and ``I`` inserts an
empty turn (3).  Blank turns and turns seen before must go; a cut-off turn that stays
costs 3 more.  Of equally cheap repairs, the one whose letters sort first is taken.

What remains to be paid from each state of a conversation is a vector of four costs.
Less its minimum, it is one of few vectors, so tables tell how every block of
``BLOCK`` turns changes every vector, and how it is edited (the method of the Four
Russians).  Costs come from the end; then blocks are expanded from the first on, each
backward from the vector at its end, so that ties are seen.

Conversations are cut into segments.  All segments are worked out side by side, and
only a vector and a state a segment are handed on in order, so that a conversation
may be of any length.

* A null role or text counts as one space.  Null ids are a conversation of their own.
* Turns follow one another by number, null first, then by role and text.  Repeated
  rows are repeated turns.
* White space is ASCII white space.  A role is told by its first letter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.llm.tables import stored
from lodestone.llm.words import map_arrow
from lodestone.operators.ordering import number_rows

SEGMENT, BLOCK = 4096, 4
RETYPE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
START, SYSTEM, USER, ASSISTANT = range(4)  # who spoke last
_THEN = (USER, USER, ASSISTANT, USER)  # who speaks next, after each
_END = (0, 2 * INSERT, INSERT, 0)  # still to be paid when no turn is left
#: A turn is a letter: its speaker, in upper case if it is cut off, or ``x`` if it must go.
TURNS = "suaoSUAOx"


def _uses(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits that use up a turn: letter, cost, who spoke last then."""
    yield "D", DELETE, state
    if turn != "x":
        extra, speaker = CUT_OFF * turn.isupper(), turn.lower()
        if speaker == "s" and state == START:
            yield "K", extra, SYSTEM
        if speaker == ("a" if _THEN[state] == ASSISTANT else "u"):
            yield "K", extra, _THEN[state]
        yield "R", extra + RETYPE, _THEN[state]


def _before(after: tuple[int, ...], turn: str) -> tuple[int, ...]:
    """What remains to be paid before a turn, from what remains after it, by state."""
    costs = [min(cost + after[then] for _, cost, then in _uses(turn, state)) for state in range(4)]
    for _ in range(3):
        costs = [min(costs[state], INSERT + costs[_THEN[state]]) for state in range(4)]
    return tuple(costs)


def _normalised(costs: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(c - min(costs) for c in costs)


@cache
def tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray]:
    """All normalised cost vectors, and which one each turn and each block makes of every vector."""
    vectors, steps = [_END], []
    for vector in vectors:  # grows while it is read
        steps.append([_normalised(_before(vector, turn)) for turn in TURNS])
        vectors += dict.fromkeys(v for v in steps[-1] if v not in vectors)
    number = {v: i for i, v in enumerate(vectors)}
    step = np.array([[number[v] for v in row] for row in steps])
    block = step
    for _ in range(BLOCK - 1):  # one more turn in front
        block = np.stack([step[block, turn] for turn in range(len(TURNS))], axis=1).reshape(len(vectors), -1)
    return vectors, step, block


def _blocks(turns: str) -> tuple[str, list[int]]:
    """The first turns that fill no block, and the numbers of all blocks."""
    rest = len(turns) % BLOCK
    digits = np.array([TURNS.index(t) for t in turns[rest:]], np.int64).reshape(-1, BLOCK)
    return turns[:rest], (digits @ len(TURNS) ** np.arange(BLOCK - 1, -1, -1)).tolist()


def vectors_before(turns: str) -> np.ndarray:
    """For every vector after a segment, the vector before it."""
    vectors, step, block = tables()
    first, blocks = _blocks(turns)
    now = np.arange(len(vectors))
    for b in reversed(blocks):
        now = block[now, b]
    for turn in reversed(first):
        now = step[now, TURNS.index(turn)]
    return now


@lru_cache(1 << 18)
def _expand(turns: str, after: int, state: int) -> tuple[str, int, int]:
    """The edits of a few turns, their cost and who spoke last, by the vector after them."""
    vectors = tables()[0]
    costs = [vectors[after]]
    for turn in reversed(turns):
        costs.append(_before(costs[-1], turn))
    edits, total = "", 0
    for i, turn in enumerate(turns):
        here, then = costs[-1 - i], costs[-2 - i]
        used = False
        while not used:
            choices = [(letter, cost, to, cost + then[to]) for letter, cost, to in _uses(turn, state)]
            choices.append(("I", INSERT, _THEN[state], INSERT + here[_THEN[state]]))
            letter, cost, state, _ = min(c for c in choices if c[3] == here[state])
            edits, total, used = edits + letter, total + cost, letter != "I"
    return edits, total, state


def edit(turns: str, after: int, state: int) -> tuple[str, int, int]:
    """The edits of a segment, their cost and who spoke last, by the vector after it and who spoke before."""
    _, _, block = tables()
    first, blocks = _blocks(turns)
    vectors = [after]
    for b in reversed(blocks):
        vectors.append(int(block[vectors[-1], b]))
    edits, total = [], 0
    starts = range(len(first), len(turns), BLOCK)
    for part, vector in zip([first, *(turns[i : i + BLOCK] for i in starts)], reversed(vectors), strict=True):
        found, cost, state = _expand(part, vector, state)
        edits.append(found)
        total += cost
    return "".join(edits), total, state


_TYPES = {"bigint": pa.int64(), "string": pa.string(), "array<bigint>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}


def _map_rows(df: DataFrame, fn: Callable[[Iterator[dict]], Iterator[dict]], schema: str) -> DataFrame:
    """Rows of ``df`` through ``fn``, a partition at a time.  ``conv_id`` keeps its type."""
    columns = [column.split() for column in schema.split(", ")]
    schema = f"conv_id {df.schema['conv_id'].dataType.simpleString()}, {schema}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {name: _TYPES[kind] for name, kind in columns}

        def rows() -> Iterator[dict]:
            for batch in batches:
                types["conv_id"] = batch.schema.field("conv_id").type
                yield from batch.to_pylist()

        done = fn(rows())
        while part := list(islice(done, 5_000)):
            names = ["conv_id", *(name for name, _ in columns)]
            yield pa.RecordBatch.from_arrays([pa.array([row[n] for row in part], types[n]) for n in names], names)

    return map_arrow(df, run, schema)


class Repair(NamedTuple):
    """The outcome of ``repair``.

    ``faults``: every turn as it was, with its first fault, if any.
    ``segments``: conv_id, segment, edits, their cost, and the number of illegal neighbours.
    ``turns``: what the repaired conversations say, ordered by position and part.
    """

    faults: DataFrame
    segments: DataFrame
    turns: DataFrame


def _placed(rows: DataFrame) -> DataFrame:
    """All turns in order, numbered across conversations."""
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    keyed = rows.select("conv_id", "turn", role, text).withColumn("key", F.sha2("text", 256))
    # Long texts are too large to sort by; equal beginnings are told apart by digest.
    return number_rows(keyed, ["conv_id", "turn", "role", F.substring("text", 1, 64), "key"])


def _faults(placed: DataFrame) -> DataFrame:
    """The first fault of every turn: blank, duplicate or truncated."""
    same = ["conv_id", "role", "key"]
    firsts = placed.groupBy(*same).agg(F.min("position").alias("first")).withColumnsRenamed({c: f"_{c}" for c in same})
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("position") > F.col("first"), "duplicate")
             .when(~F.col("last").isin(*".!?"), "truncated"))
    equal = F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("role") == F.col("_role")) & (F.col("key") == F.col("_key"))
    return placed.select(*same, "turn", "position", last.alias("last")).join(firsts, equal).select(
        "conv_id", "turn", "role", "position", fault.alias("fault")
    )


def _segments(faults: DataFrame) -> DataFrame:
    """Conversations in segments: their first position, and a letter for every turn and for every speaker."""
    speaker = F.substring("role", 1, 1)
    speaker = F.when(speaker.isin(*"sua"), speaker).otherwise("o")
    turn = F.when(F.col("fault") == "truncated", F.upper(speaker)).when(F.col("fault").isNotNull(), "x").otherwise(speaker)
    ordered = F.array_sort(F.collect_list(F.struct("position", turn.alias("turn"), speaker.alias("speaker"))))
    grouped = faults.groupBy("conv_id", F.floor(F.col("position") / SEGMENT).alias("segment")).agg(ordered.alias("rows"))
    return grouped.select("conv_id", "segment", F.col("rows")[0]["position"].alias("first"),
                          F.array_join("rows.turn", "").alias("turns"), F.array_join("rows.speaker", "").alias("speakers"))


def _vectors(rows: Iterator[dict]) -> Iterator[dict]:
    for row in rows:
        yield row | {"vectors": vectors_before(row["turns"]).tolist()}


def _hand_back(rows: Iterator[dict]) -> Iterator[dict]:
    """Tell every segment, the last of a conversation first, the vector after it."""
    conversation, vector = object(), 0
    for row in rows:
        if row["conv_id"] != conversation:
            conversation, vector = row["conv_id"], 0
        yield row | {"after": vector}
        vector = row["vectors"][vector]


def _edit_all(rows: Iterator[dict]) -> Iterator[dict]:
    """Edit every segment for every state that the one before may leave."""
    for row in rows:
        edits, costs, ends = zip(*(edit(row["turns"], row["after"], state) for state in range(4)), strict=True)
        speakers = row["speakers"]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(speakers, speakers[1:]))
        yield row | {"all_edits": edits, "costs": costs, "ends": ends, "illegal": illegal, "speakers": speakers[0] + speakers[-1]}


def _hand_on(rows: Iterator[dict]) -> Iterator[dict]:
    """Choose the edits of every segment by how the one before ended, and finish each conversation."""
    held: dict | None = None
    state, speaker = START, ""

    def finished(row: dict) -> dict:
        n = _END[state] // INSERT
        return row | {"edits": row["edits"] + "I" * n, "cost": row["cost"] + INSERT * n}

    for row in rows:
        if held and held["conv_id"] == row["conv_id"]:
            yield held
            row["illegal"] += speaker + row["speakers"][0] not in ("su", "ua", "au")
        else:
            if held:
                yield finished(held)
            state = START
        held = row | {"state": state, "edits": row["all_edits"][state], "cost": row["costs"][state]}
        state, speaker = row["ends"][state], row["speakers"][-1]
    if held:
        yield finished(held)


def _edited_turns(rows: Iterator[dict]) -> Iterator[dict]:
    """The turns that edits leave or add; of kept ones, the role is null."""
    names = {USER: "user", ASSISTANT: "assistant"}
    for row in rows:
        state, position, part = row["state"], row["first"], 0
        for letter in row["edits"]:
            if letter == "K" and row["turns"][position - row["first"]] in "sS":
                state = SYSTEM
            elif letter != "D":
                state = _THEN[state]
            if letter != "D":
                yield {"conv_id": row["conv_id"], "position": position, "part": part, "edit": letter, "role": None if letter == "K" else names[state]}
            position, part = (position, part + 1) if letter == "I" else (position + 1, 0)


def repair(rows: DataFrame) -> Repair:
    """Repair the conversations in ``rows`` (``conv_id``, ``turn``, ``role``, ``text``)."""
    placed = _placed(rows)
    faults = stored(_faults(placed), "conversation_faults")
    schema = "segment bigint, first bigint, turns string, speakers string"
    found = _map_rows(_segments(faults), _vectors, f"{schema}, vectors array<bigint>")
    found = _map_rows(found.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("segment")), _hand_back, f"{schema}, after bigint")
    found = _map_rows(found.repartition("conv_id", "segment"), _edit_all,
                      f"{schema}, all_edits array<string>, costs array<bigint>, ends array<bigint>, illegal bigint")
    found = _map_rows(found.repartition("conv_id").sortWithinPartitions("conv_id", "segment"), _hand_on,
                      f"{schema}, state bigint, edits string, cost bigint, illegal bigint")
    segments = stored(found, "conversation_edits")
    edited = _map_rows(segments, _edited_turns, "position bigint, part bigint, edit string, role string")
    was = placed.select("position", F.col("role").alias("_role"), "text")
    turns = edited.join(was, "position", "left").select(
        "conv_id", "position", "part", "edit", F.coalesce("role", "_role").alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text")
    )
    return Repair(faults, segments.select("conv_id", "segment", "edits", "cost", "illegal"), turns)


def _digests(rows: Iterator[dict]) -> Iterator[dict]:
    conversation, digest = None, None
    for row in rows:
        if digest is None or row["conv_id"] != conversation:
            if digest is not None:
                yield {"conv_id": conversation, "sha256": digest.hexdigest()}
            conversation, digest = row["conv_id"], hashlib.sha256()
        else:
            digest.update(b"\n")
        digest.update(f"{row['role']}:{row['text']}".encode())
    if digest is not None:
        yield {"conv_id": conversation, "sha256": digest.hexdigest()}


def text_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of every conversation's ``role:text`` lines.

    A digest depends on all text before, so each conversation flows through one task;
    it is never held as a whole.
    """
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position", "part")
    return _map_rows(ordered, _digests, "sha256 string")


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each of the ``conversations`` (``conv_id``): its faults, the cheapest repair, and the digest of the outcome."""
    done = repair(rows)
    turns = done.faults.groupBy("conv_id", "turn").agg(*[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    faults = turns.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps"), *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")]
    )
    in_order = F.array_sort(F.collect_list(F.struct("segment", "edits")))
    edits = done.segments.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.array_join(in_order["edits"], "").alias("audit"))
    digests = text_digests(done.turns).withColumnRenamed("sha256", "repaired_sha256")
    parts = conversations.select("conv_id")
    for part in (faults, edits, digests):
        parts = parts.unionByName(part, allowMissingColumns=True)
    numbers = [F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return parts.groupBy("conv_id").agg(
        *numbers, F.coalesce(F.max("audit"), F.lit("")).alias("audit"), F.coalesce(F.max("repaired_sha256"), F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
