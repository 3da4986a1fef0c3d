"""Repairing the structure of conversations at the least cost.

A conversation should be an optional system turn and then user and assistant
turns in alternation.  Turns may be kept, given the other role or deleted, and
empty ones may be inserted, each at a cost.  Which edits are cheapest is found
from the end: for every state that the repaired conversation can be in, the
least cost of finishing it from there.

Those costs are stored at checkpoints only.  Walking forward, the costs of one
stretch between checkpoints are computed again, and of the edits that keep the
total the one with the smallest letter is taken.  This happens on two levels.
Conversations are dealt into blocks of bounded size, in order; a block reduces
to the least cost between every two states, so a conversation of any length is
chained from small tables, and its blocks are walked in parallel.  Within a
block there is one checkpoint per square root of its turns.

Equal turns of a conversation are counted before they are shuffled, as all but
the first can only be deleted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.llm.words import WHITE_SPACE

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3

# A block ends after this many different turns or bytes of text.
BLOCK_TURNS = 4_096
BLOCK_BYTES = 8 << 20

# States of a repaired conversation: nothing yet, then by its last turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
# The turn that is due in each state, and the state that it leads to.
_DUE = ("user", "user", "assistant", "user")
_DUE_STATE = (_USER, _USER, _ASSISTANT, _USER)
_NEVER = 1 << 60
# Cost of ending in each state: a conversation may be empty or end with the assistant.
_END = np.array([0, _NEVER, _NEVER, 0])


def _options(state: int, role: str, fault: str) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn in the order of their letters: letter, cost and next state."""
    yield "D", DELETE, state
    if fault in ("blank", "duplicate"):
        return
    extra = TRUNCATED if fault == "truncated" else 0
    if (state, role) in _AFTER:
        yield "K", KEEP + extra, _AFTER[state, role]
    yield "R", REROLE + extra, _DUE_STATE[state]


def _steps() -> tuple[dict[tuple[str, str], int], np.ndarray]:
    """Every kind of turn with its number, and the least cost between states for each, insertions before it included."""
    inserted = np.full((4, 4), _NEVER)
    for state in range(4):
        reached = state
        for n in range(3):
            inserted[state, reached] = min(inserted[state, reached], n * INSERT)
            reached = _DUE_STATE[reached]
    kinds = [(role, fault) for role in ("s", "u", "a", "") for fault in ("", "truncated")] + [("", "blank")]
    tables = []
    for role, fault in kinds:
        edited = np.full((4, 4), _NEVER)
        for state in range(4):
            for _, cost, after in _options(state, role, fault):
                edited[state, after] = min(edited[state, after], cost)
        tables.append(_chained(inserted, edited))
    return {kind: n for n, kind in enumerate(kinds)}, np.array([*tables, inserted])


def _chained(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    """Least costs over two stretches from the least costs over each; ``then`` may be one column of costs."""
    if then.ndim == 1:
        return np.minimum((first + then).min(axis=1), _NEVER)
    return np.minimum((first[:, :, None] + then[None]).min(axis=1), _NEVER)


_KINDS, _COSTS = _steps()
_KIND_LIST = list(_KINDS)
_INSERTED = _COSTS[-1]


def block_costs(kinds: bytes, copies: int) -> np.ndarray:
    """Least cost between every two states over a block's turns and ``copies`` further deletions."""
    total = np.where(np.eye(4, dtype=bool), copies * DELETE, _NEVER)
    for kind in kinds:
        total = _chained(total, _COSTS[kind])
    return total


def walk(kinds: bytes, state: int, after: np.ndarray) -> Iterator[tuple[int, str, int]]:
    """The cheapest edits of a block from ``state``, ASCII-least, as position, letter and state reached.

    ``after`` holds the cost from each state at the block's end on.  Insertions
    carry the position of the turn that they precede.
    """
    stretch = max(1, isqrt(len(kinds)))
    starts = range(0, len(kinds), stretch)
    checkpoints = [after]
    for start in reversed(starts):
        costs = checkpoints[-1]
        for kind in reversed(kinds[start : start + stretch]):
            costs = _chained(_COSTS[kind], costs)
        checkpoints.append(costs)
    for start in starts:
        part = kinds[start : start + stretch]
        checkpoints.pop()
        costs = [checkpoints[-1]]
        for kind in reversed(part):
            costs.append(_chained(_COSTS[kind], costs[-1]))
        for at, kind in enumerate(part, start):
            here, ahead = costs.pop(), costs[-1]
            edit = ""
            while edit in ("", "I"):
                # Insertions sort between deletions and the other edits.
                options = [*_options(state, *_KIND_LIST[kind]), ("I", INSERT, _DUE_STATE[state])]
                for edit, cost, reached in sorted(options):
                    if here[state] == cost + (here if edit == "I" else ahead)[reached]:
                        break
                state = reached
                yield at, edit, state


def _classified(turns: DataFrame) -> DataFrame:
    """Different turns with ``copies``, ``seen`` (whether an earlier one has its role and text), and what they lack."""
    counted = stored(turns.groupBy("conv", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies")), "counted-turns")
    words = F.btrim("text", F.lit(WHITE_SPACE))
    counted = counted.withColumns({"said": F.md5("text"), "blank": words == "", "open": ~F.right(words, F.lit(1)).isin(*".!?")})
    first = counted.where(~F.col("blank")).groupBy("conv", "role", "said").agg(F.min(F.struct("turn")).alias("first"))
    first = first.select(F.col("conv").alias("_conv"), F.col("role").alias("_role"), F.col("said").alias("_said"), "first")
    same = F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("said") == F.col("_said"))
    earlier = ~F.col("first.turn").eqNullSafe(F.col("turn"))
    return counted.join(first, same & ~F.col("blank"), "left").select(
        "conv", "turn", "role", "text", "copies",
        F.when(F.col("blank"), "blank").when(earlier, "duplicate").when(F.col("open"), "truncated").otherwise("").alias("fault"),
    )


_FAULTS = ("blank", "duplicate", "truncated")
_LEGAL = ("su", "ua", "au")


def _blocks(turns: DataFrame) -> DataFrame:
    """Turns in order, dealt into blocks: one row per conversation, or several for a long one.

    A row holds the turns, the least costs between states, the first and last
    role initial, and how many turns have each fault.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block, size = TaskContext.get().partitionId() << 33, [], 0
        for batch in batches:
            conv_type = batch.schema.field(0).type
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                full = len(block) >= BLOCK_TURNS or size >= BLOCK_BYTES
                if block and (full or row[0] != block[0][0]):
                    yield packed(number, block, conv_type)
                    number, block, size = number + 1, [], 0
                block.append(row)
                size += len(row[2])
        if block:
            yield packed(number, block, conv_type)

    def packed(number: int, block: list[tuple], conv_type: pa.DataType) -> pa.RecordBatch:
        conv, roles, texts, copies, faults = zip(*block)
        initials = [role[:1] or " " for role in roles]
        lost = [fault in ("blank", "duplicate") for fault in faults]
        kinds = bytes(
            _KINDS["", "blank"] if gone else _KINDS[initial if initial in "sua" else "", fault]
            for initial, fault, gone in zip(initials, faults, lost)
        )
        repeats = sum(copies) - len(block)
        counts = [sum(n if gone else 1 for f, n, gone in zip(faults, copies, lost) if f == fault) for fault in _FAULTS]
        counts[1] += sum(n - 1 for n, gone in zip(copies, lost) if not gone)
        illegal = sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:])) + repeats
        columns = {
            "conv": pa.array(conv[:1], conv_type),
            "block": pa.array([number]),
            "kinds": pa.array([kinds]),
            "copies": pa.array([copies], pa.list_(pa.int64())),
            "roles": pa.array([roles], pa.list_(pa.string())),
            "texts": pa.array([texts], pa.list_(pa.string())),
            "costs": pa.array([block_costs(kinds, repeats).ravel()]),
            "initials": pa.array([initials[0] + initials[-1]]),
            "faults": pa.array([[*counts, illegal]]),
        }
        return pa.RecordBatch.from_pydict(columns)

    order = ["conv", "turn", "role", "text"]
    schema = (
        f"conv {turns.schema['conv'].dataType.simpleString()}, block long, kinds binary, copies array<long>, "
        "roles array<string>, texts array<string>, costs array<long>, initials string, faults array<long>"
    )
    rows = turns.repartitionByRange(*order).sortWithinPartitions(*order).select("conv", "role", "text", "copies", "fault")
    return stored(rows.mapInArrow(run, schema), "conversation-blocks")


def _checkpoints(blocks: DataFrame) -> DataFrame:
    """For blocks of conversations with several: the state each ``begins`` in and the costs ``after`` it."""

    def backward(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chain in batch["chain"]:
                after, found = _chained(_INSERTED, _END), []
                for link in reversed(chain):
                    found.append((chain[0]["block"], link["block"], link is chain[-1], after.tolist()))
                    after = _chained(np.array(link["costs"]).reshape(4, 4), after)
                yield pd.DataFrame(found, columns=["chain", "block", "closes", "after"])

    def ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            reached = [
                [([state] + [s for _, _, s in walk(kinds, state, np.array(after))])[-1] for state in range(4)]
                for kinds, after in zip(batch["kinds"], batch["after"])
            ]
            yield batch.drop(columns="kinds").assign(reached=reached)

    def forward(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chain in batch["chain"]:
                state, found = _START, []
                for link in chain:
                    found.append((link["block"], state, link["closes"], list(link["after"])))
                    state = link["reached"][state]
                yield pd.DataFrame(found, columns=["block", "begins", "closes", "after"])

    chains = blocks.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("block", "costs"))).alias("chain"))
    after = stored(
        chains.where(F.size("chain") > 1).select("chain").mapInPandas(backward, "chain long, block long, closes boolean, after array<long>"),
        "costs-after-blocks",
    )
    schema = "chain long, block long, closes boolean, after array<long>, reached array<long>"
    reached = after.join(blocks.select("block", "kinds"), "block").select(*after.columns, "kinds").mapInPandas(ends, schema)
    links = F.array_sort(F.collect_list(F.struct("block", "closes", "after", "reached")))
    return stored(
        reached.groupBy("chain").agg(links.alias("_links")).select(F.col("_links").alias("chain"))
        .mapInPandas(forward, "block long, begins long, closes boolean, after array<long>"),
        "states-before-blocks",
    )


def _edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every block with its edits, what they cost, and the turns that they leave."""
    for batch in batches:
        found = []
        for row in batch.itertuples():
            state, edits, roles, texts, cost = row.begins, [], [], [], 0
            for at, edit, reached in walk(row.kinds, row.begins, np.array(row.after)):
                edits.append(edit)
                if edit != "D":
                    roles.append(row.roles[at] if edit == "K" else _DUE[state])
                    texts.append("" if edit == "I" else row.texts[at])
                if edit in "KR" and _KIND_LIST[row.kinds[at]][1]:
                    cost += TRUNCATED
                if edit != "I":
                    edits.append("D" * (row.copies[at] - 1))
                state = reached
            while row.closes and _END[state]:
                edits.append("I")
                roles.append(_DUE[state])
                texts.append("")
                state = _DUE_STATE[state]
            edits = "".join(edits)
            cost += DELETE * edits.count("D") + REROLE * edits.count("R") + INSERT * edits.count("I")
            found.append((row.conv, row.block, edits, cost, roles, texts, row.initials, row.faults))
        yield pd.DataFrame(found, columns=["conv", "block", "edits", "cost", "roles", "texts", "initials", "faults"])


def repair_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Repair every conversation of ``turns``, taken in order of ``turn``, at the least cost.

    The result is ``(user assistant)`` repeated, after one system turn at most,
    or nothing.  Roles count by their initial.  Turns without a word and those
    whose role and text the conversation had before must go; those whose last
    character isn't one of ``.!?`` cost extra if they stay.  Among the cheapest
    repairs the one whose letters (D delete, I insert, K keep, R other role)
    sort first is taken.

    Returns one row per conversation, and more for long ones, numbered upwards
    by ``block``: ``conv``; ``edits``; ``cost``; ``roles`` and ``texts`` of the
    repaired turns; ``initials``, the first and last role initial before the
    repair; ``faults``, how many turns are blank, duplicate and truncated, and
    how many neighbours don't follow each other.

    A NULL role or text counts as one space, a NULL turn comes first, and turns
    with equal numbers follow in order of role and text.  Turns without a
    conversation form one of their own.  Repeated rows are duplicates, texts
    are kept whole however long, an empty table gives an empty result, and
    other columns are ignored.
    """
    own = turns.select(
        F.col(conv_id).alias("conv"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"),
    )
    blocks = _blocks(_classified(own))
    known = _checkpoints(blocks).withColumnRenamed("block", "_block")
    alone = F.array(*[F.lit(int(cost)) for cost in _chained(_INSERTED, _END)]).cast("array<long>")
    placed = blocks.join(known, F.col("block") == F.col("_block"), "left").select(
        "conv", "block", "kinds", "copies", "roles", "texts", "initials", "faults",
        F.coalesce("begins", F.lit(_START)).cast("int").alias("begins"),
        F.coalesce("closes", F.lit(True)).alias("closes"), F.coalesce("after", alone).alias("after"),
    )
    schema = (
        f"conv {own.schema['conv'].dataType.simpleString()}, block long, edits string, cost long, "
        "roles array<string>, texts array<string>, initials string, faults array<long>"
    )
    return placed.mapInPandas(_edited, schema)


def conversation_reports(
    turns: DataFrame, conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", **columns: str
) -> DataFrame:
    """One row per id in ``conversations``: what was wrong with it, its repair, and a digest of the repaired text.

    ``gaps`` counts the numbers missing between the first and last ``turn``;
    ``blank``, ``duplicate``, ``truncated`` and ``illegal`` the faults; ``cost``
    and ``audit`` describe the repair; ``repaired_sha256`` is that of the
    repaired ``role:text`` lines.  Ids without turns have zeros and nothing to
    repair.  Repeated ids give one row.  Blocks are read one after the other
    for the digest, so a long conversation never is in memory as a whole.
    """
    totals = ["blank", "duplicate", "truncated", "illegal", "cost"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, conv_type, before, audit, sums, digest = None, None, "", [], np.zeros(5, np.int64), None

        def closed() -> pa.RecordBatch:
            values = [pa.array([conv], conv_type), *(pa.array([n]) for n in sums)]
            return pa.RecordBatch.from_arrays(
                [*values, pa.array(["".join(audit)]), pa.array([digest.hexdigest()])], names=["conv", *totals, "audit", "repaired_sha256"]
            )

        for batch in batches:
            for row in batch.to_pylist():
                if digest is None or row["conv"] != conv:
                    if digest:
                        yield closed()
                    conv, conv_type = row["conv"], batch.schema.field("conv").type
                    before, audit, sums, digest, lines = "", [], np.zeros(5, np.int64), hashlib.sha256(), 0
                for role, text in zip(row["roles"], row["texts"]):
                    digest.update(("\n" * (lines > 0) + f"{role}:{text}").encode())
                    lines += 1
                sums += [*row["faults"], row["cost"]]
                sums[3] += bool(before) and before + row["initials"][0] not in _LEGAL
                before = row["initials"][-1]
                audit.append(row["edits"])
        if digest:
            yield closed()

    repaired = repair_conversations(turns, conv_id, turn, **columns)
    id_type = repaired.schema["conv"].dataType.simpleString()
    schema = ", ".join([f"conv {id_type}", *(f"{name} long" for name in totals), "audit string", "repaired_sha256 string"])
    found = repaired.repartition("conv").sortWithinPartitions("conv", "block").mapInArrow(run, schema)
    gaps = turns.groupBy(F.col(conv_id).alias("conv")).agg(
        (F.max(turn) - F.min(turn) + 1 - F.countDistinct(turn)).cast("long").alias("gaps")
    )
    # Put together by one grouping, in which a NULL id meets itself.
    parts = conversations.select(F.col(conv_id).alias("conv"), F.lit(True).alias("asked"))
    parts = parts.unionByName(found, allowMissingColumns=True).unionByName(gaps, allowMissingColumns=True)
    defaults = {"gaps": 0, **dict.fromkeys(totals, 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return (
        parts.groupBy("conv")
        .agg(F.max("asked").alias("asked"), *[F.coalesce(F.max(name), F.lit(value)).alias(name) for name, value in defaults.items()])
        .where("asked")
        .select(F.col("conv").alias(conv_id), *[F.col(name).cast("long") if value == 0 else name for name, value in defaults.items()])
    )
