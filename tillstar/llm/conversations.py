"""Repair of chat transcripts whose turns were lost, emptied, repeated, cut or mislabelled.

A transcript is sound if its roles are an optional system turn and then pairs of user and
assistant. The cheapest edits that make it so are found in blocks of turns: for each cost
vector that may hold after a block, and each content of the block, a table made once says
what the vector before it is. A transcript thus takes one lookup a block, from its end to
its start. Then its blocks are expanded in order, to name the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.texts import WHITE_SPACE, bound_batches

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: From each state of the role pattern: the role initials that may follow, and where they lead.
#: 0 is the start, 1 follows the system turn, 2 a user turn and 3 an assistant turn.
FOLLOWING = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: Cost of the turns still missing at the end, by state.
AT_END = (0, 2 * INSERT, INSERT, 0)
#: What matters of a turn: 0 if it has to go, else 1 to 8 by role initial and truncation.
INITIALS = "sua?"
SYMBOLS = 1 + 2 * len(INITIALS)
BLOCK = 3

COUNTS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
COUNT_FIELDS = pa.schema([(x.split()[0], pa.int64() if x.endswith("long") else pa.string()) for x in COUNTS.split(", ")])
ORDER = ("turn", "role", "head", "digest")


def answer(state: int) -> str:
    """The role of a turn that is inserted or relabelled in ``state``."""
    return "assistant" if state == 2 else "user"


def edits(state: int, symbol: int) -> Iterator[tuple[str, int, int]]:
    """(letter, cost, next state) of what may be done with a turn, letters ascending."""
    yield "D", DELETE, state
    if symbol:
        initial, fine = INITIALS[(symbol - 1) // 2], TRUNCATED * ((symbol - 1) % 2)
        if initial in FOLLOWING[state]:
            yield "K", fine, FOLLOWING[state][initial]
        yield "R", RELABEL + fine, FOLLOWING[state][answer(state)[0]]


def costs_before(after: tuple[int, ...], symbol: int) -> list[int]:
    """Least cost from each state on, before a turn, given the costs after it."""
    costs = [min(cost + after[to] for _, cost, to in edits(state, symbol)) for state in range(4)]
    for _ in range(2):  # two inserted turns lead back to the same state
        costs = [min(costs[s], INSERT + costs[FOLLOWING[s][answer(s)[0]]]) for s in range(4)]
    return costs


class BlockTable:
    """Every cost vector that can occur, less its smallest entry, and how blocks change it."""

    def __init__(self) -> None:
        self.vectors, number = [AT_END], {AT_END: 0}
        to, cost = [], []
        for vector in self.vectors:  # grows while it is read
            before = [costs_before(vector, symbol) for symbol in range(SYMBOLS)]
            for costs in before:
                normal = tuple(c - min(costs) for c in costs)
                if normal not in number:
                    number[normal] = len(self.vectors)
                    self.vectors.append(normal)
            to.append([number[tuple(c - min(costs) for c in costs)] for costs in before])
            cost.append([min(costs) for costs in before])
        self.step = np.array(to)
        step_cost, n = np.array(cost), len(to)
        self.to, self.cost = np.arange(n)[:, None], np.zeros((n, 1), int)
        for _ in range(BLOCK):
            self.cost = (self.cost[..., None] + step_cost[self.to]).reshape(n, -1)
            self.to = self.step[self.to].reshape(n, -1)

    @cache
    def expand(self, after: int, block: tuple[int, ...], state: int) -> tuple[str, int]:
        """The edits of a block, the least in ASCII order of the cheapest, and the state they lead to."""
        later = [after]
        for symbol in reversed(block[1:]):
            later.append(int(self.step[later[-1], symbol]))
        letters = ""
        for symbol, vector in zip(block, reversed(later)):
            then = self.vectors[vector]
            now = costs_before(then, symbol)
            letter = ""
            while letter in ("", "I"):
                inserted = FOLLOWING[state][answer(state)[0]]
                options = [(x, cost + then[to], to) for x, cost, to in edits(state, symbol)]
                options.append(("I", INSERT + now[inserted], inserted))
                letter, state = min((x, to) for x, cost, to in options if cost == now[state])
                letters += letter
        return letters, state

    def repair(self, symbols: bytes) -> tuple[int, str]:
        """Cost and letters of the cheapest edits (D, I, K, R) of a transcript."""
        turns = np.frombuffer(bytes(-len(symbols) % BLOCK) + symbols, np.uint8).reshape(-1, BLOCK)
        codes = (turns @ SYMBOLS ** np.arange(BLOCK)).tolist()
        if len(symbols) % BLOCK:  # the first block is short, so it is no table entry
            codes = codes[1:]
        vector, total, ends = 0, 0, []
        for code in reversed(codes):
            ends.append(vector)
            total += int(self.cost[vector, code])
            vector = int(self.to[vector, code])
        blocks = [tuple(b) for b in turns.tolist()]
        if len(symbols) % BLOCK:
            blocks[0] = blocks[0][-(len(symbols) % BLOCK):]
            ends.append(vector)
            costs = self.vectors[vector]
            for symbol in reversed(blocks[0]):
                costs = costs_before(costs, symbol)
            total += costs[0]
        else:
            total += self.vectors[vector][0]
        letters, state = [], 0
        for block, after in zip(blocks, reversed(ends)):
            part, state = self.expand(after, block, state)
            letters.append(part)
        return total, "".join(letters) + "I" * (AT_END[state] // INSERT)


@cache
def block_table() -> BlockTable:
    return BlockTable()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    """Rows as batches of at most ``size`` rows."""
    columns: list[list] = [[] for _ in schema]
    for row in rows:
        for column, value in zip(columns, row):
            column.append(value)
        if len(columns[0]) == size:
            yield pa.record_batch(columns, schema=schema)
            columns = [[] for _ in schema]
    if columns[0]:
        yield pa.record_batch(columns, schema=schema)


def _findings(rows: Iterator[tuple]) -> dict:
    """Counts, cost and edits of one transcript from (turn, initial, fault) in order."""
    counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), 0)
    symbols, before, first, last, distinct = bytearray(), None, None, None, 0
    for _, turn, initial, fault in rows:
        if fault == "absent":
            continue
        if fault:
            counts[fault] += 1
        counts["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        kind = INITIALS.index(initial) if initial in ("s", "u", "a") else 3
        symbols.append(0 if fault in ("blank", "duplicate") else 1 + 2 * kind + (fault == "truncated"))
    if distinct:
        counts["gaps"] = last - first + 1 - distinct
    counts["cost"], counts["audit"] = block_table().repair(bytes(symbols))
    return counts


def judged_turns(turns: DataFrame) -> DataFrame:
    """``turns`` as conv_id, turn, role, head, digest, copy, initial and fault, without texts."""
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE))
    twins = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    small = _keyed(turns).select("conv_id", *ORDER, F.right(text, F.lit(1)).alias("end"))
    return small.withColumn("copy", F.row_number().over(twins)).select(
        "conv_id", *ORDER, "copy", F.coalesce(F.left("role", F.lit(1)), F.lit(" ")).alias("initial"),
        F.when(F.col("end") == "", "blank").when(F.col("copy") > 1, "duplicate")
        .when(~F.col("end").isin(".", "!", "?"), "truncated").alias("fault"))


def _keyed(turns: DataFrame) -> DataFrame:
    """The columns used, with a short beginning and a digest of each text to order by."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", "turn", "role", F.left(text, F.lit(40)).alias("head"),
                        F.unhex(F.sha2(text, 256)).alias("digest"), "text")


def find_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per transcript: conv_id, counts of its faults, and the cheapest edits.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are taken by
    ``turn``, NULLs first; those of one number by role, then text. A turn has at most one
    fault: ``blank`` (NULL or white space), ``duplicate`` (role and text came before) or
    ``truncated`` (no ``.``, ``!`` or ``?`` at the end). ``gaps`` are numbers missing between
    the first and last turn, ``illegal`` are neighbours whose roles may not follow each other.
    ``audit`` has a letter for each edit: D deletes a turn, I inserts one, K keeps it, R gives
    it another role. A NULL conv_id is a transcript of its own, a NULL role is none of the known.
    Every conv_id of ``conversations`` gets a row, with or without turns.

    A task holds one byte per turn of a transcript, so that very long ones fit.
    """
    judged = judged_turns(turns)
    if conversations is not None:
        judged = judged.unionByName(conversations.select("conv_id").distinct().withColumn("fault", F.lit("absent")),
                                    allowMissingColumns=True)
    kind = judged.schema["conv_id"].dataType.simpleString()

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches, id_type = _peek(batches)
        found = ((conv, *map(_findings(rows).get, COUNT_FIELDS.names)) for conv, rows in groupby(_rows(batches), lambda r: r[0]))
        yield from _batches(found, COUNT_FIELDS.insert(0, pa.field("conv_id", id_type)))

    ordered = judged.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER, "copy")
    return ordered.select("conv_id", "turn", "initial", "fault").mapInArrow(audit, f"conv_id {kind}, {COUNTS}")


def _peek(batches: Iterator[pa.RecordBatch]) -> tuple[Iterator[pa.RecordBatch], pa.DataType]:
    """The batches, and the type of their first column."""
    first = next(batches, None)
    if first is None:
        return iter(()), pa.null()

    def all_batches() -> Iterator[pa.RecordBatch]:
        yield first
        yield from batches

    return all_batches(), first.schema.types[0]


def _texts_after_repairs(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """Each row of ``repairs``, followed by the turns of its transcript in order."""
    found = F.struct(*[c for c in repairs.columns if c != "conv_id"]).alias("found")
    rows = repairs.select("conv_id", found).unionByName(_keyed(turns), allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("found").isNull(), *ORDER).select("conv_id", "found", "role", "text")


def _edited(audit: str, rows: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    """(role, text) of the turns that the edits leave."""
    state = 0
    for letter in audit:
        role, text = answer(state), ""
        if letter != "I":
            _, _, own, text = next(rows)
            role = own if letter == "K" else role
        if letter != "D":
            yield role, text
            state = FOLLOWING[state][role[0]]


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired transcripts: conv_id, turn (from 0, without gaps), role and text."""
    kind = turns.schema["conv_id"].dataType.simpleString()

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches, id_type = _peek(batches)
        new = ((conv, i, *turn) for conv, rows in groupby(_rows(batches), lambda r: r[0])
               for i, turn in enumerate(_edited(next(rows)[1]["audit"], rows)))
        yield from _batches(new, pa.schema([("conv_id", id_type), ("turn", pa.int64()),
                                            ("role", pa.string()), ("text", pa.string())]))

    return _texts_after_repairs(bound_batches(turns), find_repairs(turns)).mapInArrow(
        edit, f"conv_id {kind}, turn long, role string, text string")


def repair_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``find_repairs`` with ``repaired_sha256``, of the repaired turns as ``role:text`` lines.

    The hash needs the texts of a transcript in order, so one task reads them, a batch at a time.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches, id_type = _peek(batches)
        schema = COUNT_FIELDS.insert(0, pa.field("conv_id", id_type)).append(pa.field("repaired_sha256", pa.string()))

        def digests() -> Iterator[tuple]:
            for conv, rows in groupby(_rows(batches), lambda r: r[0]):
                found, sha = next(rows)[1], hashlib.sha256()
                for i, (role, text) in enumerate(_edited(found["audit"], rows)):
                    sha.update(f"{chr(10) * (i > 0)}{role}:{text}".encode())
                yield conv, *found.values(), sha.hexdigest()

        yield from _batches(digests(), schema)

    kind = turns.schema["conv_id"].dataType.simpleString()
    return _texts_after_repairs(bound_batches(turns), find_repairs(turns, conversations)).mapInArrow(
        digest, f"conv_id {kind}, {COUNTS}, repaired_sha256 string")
