"""Repair of conversations: the cheapest edits after which user and assistant alternate.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Turns are kept (K, free), given the role that is due (R, 2), deleted
(D, 3) or inserted without text (I, 2). Blank turns and repeats of an earlier turn must go; a
truncated turn that stays costs 1 more. Of equally cheap edits, those first in the alphabet are taken.

Each turn becomes one letter for its role and fault, each conversation a signature.
What the rest of a conversation costs depends only on its last letters and on the state of the
grammar, so signatures are read from the end, in order: neighbours share the nodes of
their common ending, and for each node and state the cost to go and the best edit are worked out
once. Nodes with equal costs to go share their edits too. Sorted signatures are dealt out in ranges,
so a signature that most conversations have fills as many tasks as it needs.

Long conversations are cut into blocks of ``BLOCK`` turns. The cost of every way through a block is
found first; a pass over these small tables from the end then gives each block the costs that await it.
Only the last step, which writes the repaired turns in order, reads one conversation in one
task, turn by turn and without holding it: a checksum over a whole conversation cannot be split.

Results on odd input: turns are ordered by ``turn``, nulls first, then by a checksum of role and
text; null roles and texts count as empty; roles are known by their first letter; repeated
rows are repeats of a turn and go; turns without a conversation id form one conversation; an
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import io
import math
from collections import deque
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.llm.tables import WHITE_SPACE, settled

BLOCK = 1024
# Grammar states: 0 at the start, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
DUE = (2, 2, 3, 2)
ROLES = {2: "user", 3: "assistant"}
COMPLETE = (0, 3)
# Signature letters: sound turns by role (system, user, assistant, other), truncated ones, those that must go, the end.
SOUND, TRUNCATED, DOOMED, END = "suao", "SUAO", "1234", "$"
NO_MORE = "0,0,0,0"


@cache
def best_edits(letter: str, after: tuple[float, ...]) -> tuple[tuple[float, str, int], ...]:
    """For each grammar state before a turn: cost to go, the edits up to this turn, and the state after it.

    ``after`` holds the costs to go after the turn.
    """
    def of_turn(state: int) -> tuple[float, str, int]:
        if letter == END:
            return (after[state] if state in COMPLETE else math.inf), "", state
        options = [(3 + after[state], "D", state)]
        if letter not in DOOMED:
            fee = letter in TRUNCATED
            options.append((2 + fee + after[DUE[state]], "R", DUE[state]))
            if kept := KEPT.get((state, letter.lower())):
                options.append((fee + after[kept], "K", kept))
        return min(options)

    own = [of_turn(state) for state in range(4)]
    best = own
    for _ in range(2):  # two insertions lead from any state to any that an insertion can reach
        inserted = [best[DUE[state]] for state in range(4)]
        best = [min(mine, (2 + cost, "I" + edits, end)) for mine, (cost, edits, end) in zip(own, inserted)]
    return tuple(best)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to rows sorted by (tail, ending) the costs, edits and end states for each state a block may start in."""
    tail, ending, path, solved = None, "", [], None
    for batch in batches:
        out = []
        for now, letters in zip(batch.column("tail").to_pylist(), batch.column("ending").to_pylist()):
            if (now, letters) != (tail, ending):
                shared = 0
                if now == tail:
                    while shared < min(len(letters), len(ending)) and letters[shared] == ending[shared]:
                        shared += 1
                else:
                    awaited = tuple(float(cost) for cost in now.split(","))
                    path = [(0, awaited, None)]
                del path[shared + 1:]
                for letter in letters[shared:]:
                    base, after, _ = path[-1]
                    edits = best_edits(letter, after)
                    least = min(cost for cost, *_ in edits)
                    path.append((base + least, tuple(cost - least for cost, *_ in edits), edits))
                tail, ending, solved = now, letters, [_unrolled(path, start) for start in range(4)]
            out.append(solved)
        costs, audits, ends = ([[way[i] for way in ways] for ways in out] for i in range(3))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(costs, pa.list_(pa.float64())), pa.array(audits, pa.list_(pa.string())),
             pa.array(ends, pa.list_(pa.int32()))], [*batch.schema.names, "costs", "audits", "ends"])


def _unrolled(path: list[tuple], start: int) -> tuple[float, str, int]:
    """What a block costs by itself from a state, its edits, and the state it ends in."""
    (base, costs, _), audit, state = path[-1], [], start
    if math.isinf(costs[start]):
        return math.inf, "", start
    for _, _, edits in reversed(path[1:]):
        _, letters, state = edits[state]
        audit.append(letters)
    return base + costs[start] - path[0][1][state], "".join(audit), state


def solve_blocks(blocks: DataFrame) -> DataFrame:
    """``blocks`` (conv, block, tail, ending, ...) with costs, audits and ends for each state they may start in."""
    order = ["tail", "ending", "conv", "block"]
    schema = T.StructType([*blocks.schema.fields, *T.StructType.fromDDL("costs array<double>, audits array<string>, ends array<int>")])
    return blocks.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_solve, schema)


def numbered(rows: DataFrame, keys: list[str], order: list[Column | str], name: str) -> DataFrame:
    """``rows`` with their place, from 0, among those with equal ``keys``; a key may fill any number of tasks."""
    ranges = settled(rows.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # only the first key of a range can have begun in an earlier one: at most one row per range
    begun = ranges.groupBy("_range", *keys).agg(F.count("*").alias("_n")).withColumn("_before", F.sum("_n").over(earlier)) \
        .where("_before > 0").select("_range", "_before", F.struct(*keys).alias("_key"))
    place = F.row_number().over(Window.partitionBy("_range", *keys).orderBy(*order)) - 1
    return ranges.withColumn(name, place).withColumn("_key", F.struct(*keys)) \
        .join(F.broadcast(begun), ["_range", "_key"], "left") \
        .withColumn(name, F.col(name) + F.coalesce("_before", F.lit(0))).drop("_range", "_key", "_before")


def read_turns(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns under fixed names, with the checksum that orders turns of equal number and finds repeats."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in (role, text))
    return turns.select(F.col(conv).alias("conv"), F.col(turn).alias("turn"), role.alias("role"), text.alias("text"),
                        F.md5(F.concat(role, F.lit("\0"), text)).alias("mark"))


def with_faults(turns: DataFrame) -> DataFrame:
    """Role letter and first fault of each turn; texts are left behind."""
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    initial = F.left("role", F.lit(1))
    narrow = turns.select("conv", "turn", "mark", F.when(initial.isin(*"sua"), initial).otherwise("o").alias("initial"), last.alias("last"))
    fault = F.when(F.col("last") == "", "blank").when(F.col("copy") > 0, "duplicate") \
        .when(~F.col("last").isin(*".!?"), "truncated").otherwise("")
    return numbered(narrow, ["conv", "mark"], ["turn"], "copy").withColumn("fault", fault).drop("last")


def signature_blocks(faults: DataFrame, block: int) -> DataFrame:
    """One row per conversation and ``block`` turns: signature read from its end, first turn, and wrong neighbours."""
    sound = F.lit(SOUND)
    letter = F.when(F.col("fault").isin("blank", "duplicate"), F.translate("initial", SOUND, DOOMED)) \
        .when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    placed = numbered(faults.withColumn("letter", letter), ["conv"], ["turn", "mark", "copy"], "place")
    blocks = placed.groupBy("conv", F.floor(F.col("place") / block).alias("block")).agg(
        F.min(F.struct("turn", "mark")).alias("first"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda x: x.letter), "").alias("letters"))
    in_order = Window.partitionBy("conv").orderBy("block")
    joined = F.concat(F.coalesce(F.lag(F.right("letters", F.lit(1))).over(in_order), F.lit("")), "letters")
    roles = F.translate(joined, TRUNCATED + DOOMED, SOUND + SOUND)
    is_last = F.lead("block").over(in_order).isNull()
    return blocks.select("conv", "block", "first.turn", "first.mark", is_last.alias("is_last"),
                         F.concat(F.when(is_last, END).otherwise(""), F.reverse("letters")).alias("ending"),
                         (F.length(joined) - 1 - F.regexp_count(roles, F.lit("(?=su|ua|au)"))).alias("illegal"))


def with_tails(blocks: DataFrame) -> DataFrame:
    """``blocks`` with the costs that await them after their last turn, the least being 0."""
    parts = blocks.where((F.col("block") > 0) | ~F.col("is_last"))  # of conversations with several blocks
    ways = [",".join("0" if i == j else "inf" for i in range(4)) for j in range(4)]  # ending in one state only
    tails = F.when(F.col("is_last"), F.array(F.lit(NO_MORE))).otherwise(F.array(*map(F.lit, ways)))
    tables = solve_blocks(parts.select("conv", "block", "ending", F.explode(tails).alias("tail")))

    def from_the_end(solved: pd.DataFrame) -> pd.DataFrame:
        found, awaited = [], None
        for block, rows in sorted(solved.groupby("block"), key=lambda item: -item[0]):
            costs = dict(zip(rows["tail"], rows["costs"]))
            if awaited is None:
                tail, awaited = NO_MORE, list(costs[NO_MORE])
            else:
                tail = ",".join(str(cost - min(awaited)) for cost in awaited)
                awaited = [min(costs[way][start] + cost for way, cost in zip(ways, awaited)) for start in range(4)]
            found.append((rows["conv"].iloc[0], block, tail))
        return pd.DataFrame(found, columns=["conv", "block", "tail"])

    schema = T.StructType([blocks.schema["conv"], *T.StructType.fromDDL("block long, tail string")])
    awaited = tables.select("conv", "block", "tail", "costs").groupBy("conv").applyInPandas(from_the_end, schema) \
        .select(F.struct("conv", "block").alias("part"), "tail")  # as a struct, a null id equals itself
    whole = blocks.where((F.col("block") == 0) & F.col("is_last")).withColumn("tail", F.lit(NO_MORE))
    return whole.unionByName(parts.withColumn("part", F.struct("conv", "block")).join(awaited, "part").drop("part"))


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conversation, cost, edit, role, text) for every block and edit in order; deleted turns and blocks have no role."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conv, group in groupby(rows, key=lambda row: row[0]):
        start, state, due = 0, 0, deque()
        for _, role, text, costs, audits, ends in group:
            if audits is not None:  # a block comes right before its first turn
                due.extend(audits[start])
                yield conv, int(costs[start]), "", None, None
                start = ends[start]
                continue
            while (edit := due.popleft()) == "I":
                state = DUE[state]
                yield conv, 0, edit, ROLES[state], ""
            if edit == "K":
                state = KEPT[state, role[0]]
            elif edit == "R":
                state = DUE[state]
                role = ROLES[state]
            yield (conv, 0, edit, None, None) if edit == "D" else (conv, 0, edit, role, text)
        for edit in due:  # insertions at the end
            state = DUE[state]
            yield conv, 0, edit, ROLES[state], ""


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def turns():
        for conv, edits in groupby(_replay(batches), key=lambda edit: edit[0]):
            for place, (*_, role, text) in enumerate(edit for edit in edits if edit[3] is not None):
                yield conv, place, role, text

    return _batched(turns(), ["conv", "place", "role", "text"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def conversations():
        for conv, edits in groupby(_replay(batches), key=lambda edit: edit[0]):
            total, audit, digest, between = 0, io.StringIO(), hashlib.sha256(), ""
            for _, cost, edit, role, text in edits:
                total += cost
                audit.write(edit)
                if role is not None:
                    digest.update(f"{between}{role}:{text}".encode())
                    between = "\n"
            yield conv, total, digest.hexdigest(), audit.getvalue()

    return _batched(conversations(), ["conv", "cost", "repaired_sha256", "audit"])


def _batched(rows: Iterator[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Record batches of at most 5,000 rows, fewer if their last column is long."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1])
        if len(held) == 5_000 or size > 1 << 22:
            yield pa.RecordBatch.from_arrays([pa.array(list(column)) for column in zip(*held)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(list(column)) for column in zip(*held)], names)


def _merged(turns: DataFrame, solved: DataFrame) -> DataFrame:
    """Turns in order, the edits of each block right before its first turn; a conversation lies in one partition."""
    no_edits = [F.lit(None).cast(kind).alias(name) for name, kind in
                (("costs", "array<double>"), ("audits", "array<string>"), ("ends", "array<int>"))]
    no_text = [F.lit(None).cast("string").alias(name) for name in ("role", "text")]
    blocks = solved.select("conv", "turn", "mark", "block", *no_text, "costs", "audits", "ends")
    last = F.lit((1 << 63) - 1).alias("block")
    return turns.select("conv", "turn", "mark", last, "role", "text", *no_edits).unionByName(blocks) \
        .repartition("conv").sortWithinPartitions("conv", "turn", "mark", "block") \
        .select("conv", "role", "text", "costs", "audits", "ends")


def repaired_turns(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                   block: int = BLOCK) -> DataFrame:
    """The turns of all repaired conversations: conversation, place from 0, role and text."""
    read = read_turns(turns, conv, turn, role, text)
    solved = solve_blocks(with_tails(settled(signature_blocks(with_faults(read), block))))
    schema = T.StructType([read.schema["conv"], *T.StructType.fromDDL("place long, role string, text string")])
    return _merged(read, solved).mapInArrow(_repaired, schema).withColumnRenamed("conv", conv)


def describe_repairs(turns: DataFrame, ids: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn",
                     role: str = "role", text: str = "text", block: int = BLOCK) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and their cost, and a checksum of the repaired turns.

    ``gaps`` counts numbers missing between the first and last turn, ``illegal`` neighbours whose roles
    don't follow each other. Conversations that occur only in ``ids`` have no turns left and get an empty result.
    """
    read = read_turns(turns, conv, turn, role, text)
    faults = settled(with_faults(read))
    blocks = settled(signature_blocks(faults, block))
    schema = T.StructType([read.schema["conv"], *T.StructType.fromDDL("cost long, repaired_sha256 string, audit string")])
    repairs = _merged(read, solve_blocks(with_tails(blocks))).mapInArrow(_digests, schema)
    kinds = ["blank", "duplicate", "truncated"]
    gaps = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    counts = faults.groupBy("conv", "turn").agg(*[F.count_if(F.col("fault") == kind).alias(kind) for kind in kinds]) \
        .groupBy("conv").agg(F.coalesce(gaps, F.lit(0)).alias("gaps"), *[F.sum(kind).alias(kind) for kind in kinds])
    parts = counts.unionByName(blocks.groupBy("conv").agg(F.sum("illegal").alias("illegal")), allowMissingColumns=True) \
        .unionByName(repairs, allowMissingColumns=True)
    if ids is not None:
        parts = parts.unionByName(ids.select(F.col(conv).alias("conv")).distinct(), allowMissingColumns=True)
    numbers = ["gaps", *kinds, "illegal", "cost"]
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return parts.groupBy(F.col("conv").alias(conv)).agg(
        *[F.coalesce(F.max(name), F.lit(0)).cast("long").alias(name) for name in numbers],
        *[F.coalesce(F.max(name), F.lit(value)).alias(name) for name, value in nothing.items()])
