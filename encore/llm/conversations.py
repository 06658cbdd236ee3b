"""Repair the structure of chat transcripts at the least cost.

A sound conversation has at most one system turn, at its start, then turns of
user and assistant in alternation, ending with the assistant's. Faulty ones are
repaired by edits of their rows: K keeps a row, R gives it the role that is due,
D deletes it, and I inserts an empty turn of the role that is due. Blank and
repeated rows have to go. Of the cheapest repairs, the one whose edits, read as
a string, come first in ASCII order is taken.

What a sequence of edits leaves open is one of four states: nothing yet, or a
last turn of system, user or assistant. The best edits are found by divide and
conquer: the costs of reaching each state from the left and of ending well from
each state on the right meet in the middle, the best crossing splits the problem
in two, and memory stays in proportion to the rows. Long conversations are cut
into segments. Each segment sums up as the costs between its states, the same
search over these sums finds the crossings between segments, and then every
segment is solved on its own, so that no task holds a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.staging import Stage

RELABEL, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
#: A row's first fault.
FINE, TRUNCATED, BLANK, DUPLICATE = range(4)
#: States, and classes of roles less one: nothing yet, then a last turn of system, user, assistant.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
OTHER_ROLE = 3
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: The state after a turn of the role that is due.
DUE = (USER, USER, ASSISTANT, USER)
#: Inserted turns that lead from each state to a sound end.
CLOSING = (0, 2, 1, 0)
FOLLOWS = {(0, 1), (1, 2), (2, 1)}
NEVER = 1 << 50
#: Segments hold up to 2 ** SEGMENT_BITS rows.
SEGMENT_BITS = 12
WHITE = " \t\n\x0b\f\r"

#: costs[start][end], and places[start][end] that order the edits of different ends from one start.
Table = tuple[tuple[tuple[int, ...], ...], tuple[tuple, ...]]


@cache
def row_edits(code: int) -> Table:
    """Least costs of one row and the inserts before it between any two states, with the edits as strings."""
    role, fault = code % 4, code // 4
    best = [[(NEVER, "")] * 4 for _ in range(4)]
    for start in range(4):
        state = start
        for inserts in range(3):
            options = [(state, DELETE, "D")]
            if fault in (FINE, TRUNCATED):
                more = UNFINISHED if fault == TRUNCATED else 0
                options.append((DUE[state], RELABEL + more, "R"))
                if role != OTHER_ROLE and (role + 1 == DUE[state] or (role + 1 == SYSTEM and state == EMPTY)):
                    options.append((role + 1, more, "K"))
            for end, cost, letter in options:
                best[start][end] = min(best[start][end], (cost + INSERT * inserts, "I" * inserts + letter))
            state = DUE[state]
    return tuple(tuple(c for c, _ in row) for row in best), tuple(tuple(e for _, e in row) for row in best)


def forward(costs: list[int], ranks: list[int], table: Table) -> tuple[list[int], list[int]]:
    """Least cost of each state after one more element, and the order of the edits that reach the states.

    Edits that end in a row's own letter are never the beginning of one
    another, so the order of what came before decides, then the new edits.
    """
    reached = []
    for end in range(4):
        reached.append(min((costs[s] + table[0][s][end], ranks[s], table[1][s][end]) for s in range(4) if costs[s] < NEVER))
    order = sorted(range(4), key=lambda end: (reached[end][0] >= NEVER, *reached[end][1:]))
    return [min(r[0], NEVER) for r in reached], [order.index(end) for end in range(4)]


def from_state(start: int, tables: list[Table]) -> tuple[list[int], list[int]]:
    costs, ranks = [NEVER] * 4, [0] * 4
    costs[start] = 0
    for table in tables:
        costs, ranks = forward(costs, ranks, table)
    return costs, ranks


def crossings(tables: list[Table], start: int, after: tuple[int, ...]) -> list[int]:
    """The state after each element on the best way from ``start``, where ``after`` prices the last state."""
    if len(tables) < 2:
        return [min(range(4), key=lambda end: (min(table[0][start][end] + after[end], NEVER), table[1][start][end]))
                for table in tables]
    middle = len(tables) // 2
    left, ranks = from_state(start, tables[:middle])
    right = list(after)
    for table in reversed(tables[middle:]):
        right = [min(table[0][s][end] + right[end] for end in range(4)) for s in range(4)]
    state = min(range(4), key=lambda s: (min(left[s] + right[s], NEVER), ranks[s]))
    return crossings(tables[:middle], start, only(state)) + crossings(tables[middle:], state, after)


def only(state: int) -> tuple[int, ...]:
    return tuple(0 if s == state else NEVER for s in range(4))


def closing() -> tuple[int, ...]:
    return tuple(n * INSERT for n in CLOSING)


@lru_cache(1 << 14)
def solve_short(codes: bytes, start: int, after: tuple[int, ...]) -> list[int]:
    return crossings([row_edits(c) for c in codes], start, after)


def solve(codes: bytes, start: int, after: tuple[int, ...]) -> list[int]:
    """``crossings`` of rows given as codes; those of short runs are kept, as most conversations look alike."""
    return solve_short(codes, start, after) if len(codes) <= 32 else crossings([row_edits(c) for c in codes], start, after)


def edits(codes: bytes, start: int = EMPTY, end: int | None = None) -> tuple[int, str, list[tuple[int, int, str | None, bool]]]:
    """Cost, edits as a string, and the rows that result: (row, place among the row's, new role or None, has text).

    Without ``end`` the conversation ends here, and missing last turns are inserted.
    """
    cost, letters, rows, state = 0, [], [], start
    for i, reached in enumerate(solve(codes, start, closing() if end is None else only(end))):
        table = row_edits(codes[i])
        cost += table[0][state][reached]
        done = table[1][state][reached]
        letters.append(done)
        for n, letter in enumerate(done):
            if letter != "D":
                state = reached if letter == "K" else DUE[state]
                rows.append((i, n, None if letter == "K" else NAMES[state], letter != "I"))
    if end is None and codes:
        for n in range(CLOSING[state]):
            state = DUE[state]
            letters.append("I")
            cost += INSERT
            rows.append((len(codes) - 1, 8 + n, NAMES[state], False))
    return cost, "".join(letters), rows


def illegal_pairs(roles: list[int]) -> int:
    return sum(pair not in FOLLOWS for pair in zip(roles, roles[1:]))


class Repair(NamedTuple):
    """``report`` has a row per conversation, ``turns`` the repaired rows, ordered by (place, part) within a conversation."""

    report: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Repair every conversation of ``turns`` (conv_id, turn, role, text).

    Rows are taken by turn, nulls first; rows of one turn by role, the first
    64 characters of the text and a hash of it. The role's first letter counts
    (s, u or a); other and null roles can't be kept as they are. A row is blank
    without any character but white space (null texts too), a duplicate if role
    and text came before in the conversation, and truncated if it doesn't end
    in a full stop, exclamation or question mark; its first fault counts. Other
    columns are ignored. Rows with a null conv_id are one conversation.

    ``report``: conv_id, gaps (turn numbers missing between least and
    greatest), blank, duplicate, truncated, illegal (neighbours whose roles
    can't follow each other), cost and audit, the edits' letters in order.
    """
    stage = Stage(turns.sparkSession, "repair_conversations")
    bare = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE))
    role = F.substring(F.coalesce("role", F.lit("")), 1, 1)
    role_class = F.when(role == "s", 0).when(role == "u", 1).when(role == "a", 2).otherwise(OTHER_ROLE)
    fault = F.when(bare == "", BLANK).when(F.substring(bare, -1, 1).isin(".", "!", "?"), FINE).otherwise(TRUNCATED)
    order = ["conv_id", "turn", "role", "head", "same"]
    placed = stage.save(turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"),
        F.substring("text", 1, 64).alias("head"), F.md5(F.to_json(F.struct("role", "text"))).alias("same"),
        (role_class + 4 * fault).alias("code"),
    ).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "placed")

    firsts = placed.groupBy("conv_id", "same").agg(F.min("place").alias("place"))
    marks = placed.select("conv_id", "place", "code").union(firsts.select("conv_id", "place", F.lit(-1)))
    segments = stage.save(marks.groupBy("conv_id", F.shiftright("place", SEGMENT_BITS)).agg(
        F.array_sort(F.collect_list(F.struct("place", "code"))).alias("marks")).select("conv_id", "marks").mapInArrow(
            summed_segments, f"conv_id {kind(placed)}, segment long, places array<long>, codes binary, sums array<long>"), "segments")

    ways = segments.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "segment", "sums", F.substring("codes", 1, 1).alias("first"), F.substring("codes", -1, 1).alias("last")))).alias("chain")
    ).select("chain").mapInArrow(segment_ways, "way_of long, start int, end int, illegal_before int")
    solved = stage.save(segments.drop("sums").join(ways, F.expr("segment = way_of")).drop("way_of").mapInArrow(
        solved_segments, f"conv_id {kind(placed)}, segment long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "audit string, turns array<struct<place long, part int, role string, kept boolean>>"), "solved")

    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    numbers = placed.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    found = solved.groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in counts], F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("segment", "audit"))), lambda s: s["audit"]), "").alias("audit"))
    report = numbers.join(found, numbers["conv_id"].eqNullSafe(found["conv_id"])).select(numbers["conv_id"], "gaps", *counts, "audit")

    kept = solved.select("conv_id", F.explode("turns").alias("t")).select(
        "conv_id", "t.part", F.col("t.place").alias("row"), F.col("t.role").alias("new_role"), "t.kept")
    repaired = kept.join(placed.select("place", "role", "text"), F.expr("row = place")).select(
        "conv_id", "place", "part", F.coalesce("new_role", "role").alias("role"), F.when(F.col("kept"), F.col("text")).otherwise("").alias("text"))
    return Repair(report, repaired)


def kind(frame: DataFrame) -> str:
    return frame.schema["conv_id"].dataType.simpleString()


def summed_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark repeated rows of each segment and sum up its costs and orders between states."""
    for batch in batches:
        marks = batch.column("marks")
        flat, bounds = marks.flatten(), marks.offsets.to_numpy()
        bounds = bounds - bounds[0]
        places, codes = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(2))
        rows = codes >= 0
        repeated = rows.copy()
        repeated[1:] &= codes[:-1] >= 0  # a first occurrence comes right after its own mark
        codes = np.where(repeated & (codes // 4 != BLANK), codes % 4 + 4 * DUPLICATE, codes)
        out = {"segment": [], "places": [], "codes": [], "sums": []}
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            of_rows = np.flatnonzero(rows[a:b]) + a
            code = codes[of_rows].astype(np.uint8).tobytes()
            out["segment"].append(int(places[a]))
            out["places"].append(places[of_rows])
            out["codes"].append(code)
            out["sums"].append(segment_sums(code))
        yield pa.record_batch([batch.column("conv_id"), pa.array(out["segment"], pa.int64()), pa.array(out["places"], pa.list_(pa.int64())),
                               pa.array(out["codes"], pa.binary()), pa.array(out["sums"], pa.list_(pa.int64()))],
                              ["conv_id", *out])


@lru_cache(1 << 14)
def short_sums(codes: bytes) -> list[int]:
    found = [from_state(start, [row_edits(c) for c in codes]) for start in range(4)]
    return [value for part in (0, 1) for one in found for value in one[part]]


def segment_sums(codes: bytes) -> list[int]:
    """Costs and orders between states, as 16 and 16 numbers."""
    return short_sums(codes) if len(codes) <= 32 else short_sums.__wrapped__(codes)


def segment_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """States at the bounds of each segment; the last one's end is null, as its conversation ends there."""
    for batch in batches:
        out = []
        for chain in batch.column("chain"):
            chain = chain.as_py()
            start = EMPTY
            ends = []
            if len(chain) > 1:
                tables = [tuple(tuple(tuple(c["sums"][at + 4 * s : at + 4 * s + 4]) for s in range(4)) for at in (0, 16)) for c in chain]
                ends = crossings(tables, EMPTY, closing())[:-1]
            for i, part in enumerate(chain):
                before = illegal_pairs([chain[i - 1]["last"][0] % 4, part["first"][0] % 4]) if i else 0
                end = ends[i] if i < len(ends) else None
                out.append((part["segment"], start, end, before))
                start = end
        columns = list(zip(*out)) if out else [[]] * 4
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.int32()))],
                              ["way_of", "start", "end", "illegal_before"])


def solved_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"]
    turn = pa.struct([("place", pa.int64()), ("part", pa.int32()), ("role", pa.string()), ("kept", pa.bool_())])
    for batch in batches:
        out = []
        for codes, places, start, end, before in zip(*(batch.column(c).to_pylist() for c in ("codes", "places", "start", "end", "illegal_before"))):
            cost, audit, rows = edits(codes, start, end)
            faults = [c // 4 for c in codes]
            out.append((faults.count(BLANK), faults.count(DUPLICATE), faults.count(TRUNCATED), illegal_pairs([c % 4 for c in codes]) + before, cost, audit,
                        [{"place": places[i], "part": n, "role": role, "kept": text} for i, n, role, text in rows]))
        columns = list(zip(*out)) if out else [[]] * 7
        kinds = [pa.int64()] * 5 + [pa.string(), pa.list_(turn)]
        yield pa.record_batch([batch.column("conv_id"), batch.column("segment"), *[pa.array(c, t) for c, t in zip(columns, kinds)]],
                              ["conv_id", "segment", *names])


def transcript_hashes(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's lines ``role:text``, joined by newlines.

    Such a hash is one sequential computation, so a conversation's rows pass
    through one task, but row by row: memory doesn't depend on their number.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        ids, found = [], []
        id_type = None
        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                line = f"{role or ''}:{text or ''}".encode()
                if state is None or conv != current:
                    if state is not None:
                        ids.append(current)
                        found.append(state.hexdigest())
                    current, state = conv, hashlib.sha256(line)
                else:
                    state.update(b"\n")
                    state.update(line)
            if len(ids) >= 1000:
                yield pa.record_batch([pa.array(ids, id_type), pa.array(found, pa.string())], ["conv_id", "sha256"])
                ids, found = [], []
        if state is not None:
            yield pa.record_batch([pa.array([*ids, current], id_type), pa.array([*found, state.hexdigest()], pa.string())], ["conv_id", "sha256"])

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part").select("conv_id", "role", "text").mapInArrow(
        run, f"conv_id {kind(turns)}, sha256 string")
