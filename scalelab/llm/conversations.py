"""Repairing the structure of chat conversations with as few edits as possible.

A sound conversation is an optional system turn, then user and assistant turns
by turns, ending with the assistant.  Exports break this: turns are lost, empty,
sent twice or credited to the wrong speaker.  Each turn can be kept, given the
other speaker or deleted, and empty turns can be inserted; the cheapest series
of edits is found by dynamic programming over four states (nothing yet, after
system, after user, after assistant).

Conversations are dealt to tasks by id and sorted by turn, and the four states'
costs are carried from one Arrow batch to the next.  So a conversation of any
length needs the memory of one batch.  What cannot be settled before its end is
which edits were best: that is kept as four bytes a turn, and for a giant
conversation written out in blocks, which a second pass walks backwards.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scalelab.session import fresh_path

WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
SENTENCE_ENDS = ".!?"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: Keeping a turn that breaks off in the middle of a sentence costs this much.
TRUNCATED_COST = 1
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state each speaker leads to, where allowed.
FOLLOWS = {
    NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER},
}
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Turns inserted to end a conversation in each state.
CLOSING = {NOTHING: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}
#: What can happen at a turn: up to two insertions, then one edit of the turn itself.
EDITS = [INSERT * n + own for n in range(3) for own in (KEEP, REROLE, DELETE)]
#: Turns whose best edits are held in memory; longer conversations write them out in blocks.
BLOCK_TURNS = 1_000_000

FAULTS = ("blank", "duplicate", "truncated")
COUNTS = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint"


def next_speaker(state: int) -> int:
    return ASSISTANT if state == USER else USER


class EditTable:
    """Best edits from one turn to the next; worked out once for each situation that occurs.

    A layer holds, per state, (cost above the cheapest, place among the edit
    strings in ASCII order) or None.  The strings themselves are not needed to
    compare them: none is the beginning of another, so earlier places decide.
    """

    START = ((0, 0), None, None, None)

    def __init__(self) -> None:
        self.known: dict = {}

    def advance(self, layer: tuple, speaker: str, fault: str | None) -> tuple[tuple, int, tuple]:
        """(next layer, cost added to all, per state the previous state and the edits)."""
        found = self.known.get((layer, speaker, fault))
        if found is None:
            found = self.known[layer, speaker, fault] = self._advance(layer, speaker, fault)
        return found

    def _advance(self, layer: tuple, speaker: str, fault: str | None) -> tuple[tuple, int, tuple]:
        best: list = [None] * 4
        for before, reached in enumerate(layer):
            if reached is None:
                continue
            for edits in EDITS:
                state = before
                for _ in edits[:-1]:
                    state = next_speaker(state)
                own = edits[-1]
                if own != DELETE and fault in ("blank", "duplicate"):
                    continue
                if own == KEEP:
                    if speaker not in FOLLOWS[state]:
                        continue
                    state = FOLLOWS[state][speaker]
                elif own == REROLE:
                    state = next_speaker(state)
                cost = reached[0] + sum(COSTS[e] for e in edits)
                if fault == "truncated" and own != DELETE:
                    cost += TRUNCATED_COST
                option = (cost, reached[1], edits, before)
                if best[state] is None or option < best[state]:
                    best[state] = option
        least = min(option[0] for option in best if option)
        places = sorted((option[1:3], state) for state, option in enumerate(best) if option)
        place = {state: i for i, (_, state) in enumerate(places)}
        layer = tuple(option and (option[0] - least, place[state]) for state, option in enumerate(best))
        return layer, least, tuple(option and (option[3], option[2]) for option in best)


def pack_moves(moves: tuple) -> int:
    """The best edits into each state as one 32-bit number."""
    return sum((EDITS.index(move[1]) << 2 | move[0]) << 8 * state for state, move in enumerate(moves) if move)


def walk_back(trail: array, state: int) -> tuple[str, int]:
    """Edits that lead to ``state`` along a trail of packed moves, and the state they start from."""
    edits = []
    for moves in reversed(trail):
        move = moves >> 8 * state & 0xFF
        edits.append(EDITS[move >> 2])
        state = move & 3
    return "".join(reversed(edits)), state


class Repair:
    """One conversation while its turns go by."""

    def __init__(self, table: EditTable) -> None:
        self.table, self.layer, self.cost = table, EditTable.START, 0
        self.trail, self.blocks = array("I"), 0
        self.counts = dict.fromkeys((*FAULTS, "illegal"), 0)
        self.previous: tuple | None = None
        self.first_turn = self.last_turn = None
        self.different_turns = 0
        self.texts: list = [hashlib.sha256(), None, None, None]

    def add(self, turn: str | None, role: str | None, text: str | None, repeats: bool) -> None:
        body = (text or "").rstrip(WHITE_SPACE)
        if not body:
            fault = "blank"
        elif repeats or self.previous == (turn, role, text):
            fault = "duplicate"
        elif body[-1] not in SENTENCE_ENDS:
            fault = "truncated"
        else:
            fault = None
        if fault:
            self.counts[fault] += 1
        speaker = (role or "")[:1]
        if self.previous is not None:
            self.counts["illegal"] += (self.previous[1] or "")[:1] + speaker not in ("su", "ua", "au")
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.different_turns += 1
        self.previous = (turn, role, text)

        self.layer, cost, moves = self.table.advance(self.layer, speaker, fault)
        self.cost += cost
        self.trail.append(pack_moves(moves))
        line = f":{text}".encode("utf-8", "surrogatepass") if fault in (None, "truncated") else b""
        before, self.texts = self.texts, [None] * 4
        for state, move in enumerate(moves):
            if move:
                self.texts[state] = self._written(before[move[0]].copy(), move[0], move[1], role, line)

    @staticmethod
    def _written(digest, state: int, edits: str, role: str | None, line: bytes):
        for edit in edits:
            if edit == DELETE:
                continue
            if state != NOTHING:
                digest.update(b"\n")
            if edit == KEEP:
                state = FOLLOWS[state][role[:1]]
                digest.update(role.encode("utf-8", "surrogatepass") + line)
            else:
                state = next_speaker(state)
                digest.update(NAMES[state].encode() + (b":" if edit == INSERT else line))
        return digest

    def finish(self) -> tuple[int, dict]:
        """The state the best edits end in, and the figures of the conversation."""
        options = [
            (reached[0] + len(CLOSING[state]) * COSTS[INSERT], reached[1], state)
            for state, reached in enumerate(self.layer) if reached
        ]
        cost, _, state = min(options)
        digest = self._written(self.texts[state].copy(), state, CLOSING[state], None, b"")
        gaps = 0 if self.last_turn is None else int(self.last_turn) - int(self.first_turn) + 1 - self.different_turns
        return state, self.counts | {"gaps": gaps, "cost": self.cost + cost, "checksum": digest.hexdigest()}


def seen_before(turns: DataFrame) -> DataFrame:
    """``turns`` with ``repeats``: whether the conversation holds the same role and text at an earlier turn.

    The comparison uses a hash of both.  What occurs at several turns is staged,
    so that the planner knows its size; where it is small, no text is shuffled
    for this.
    """
    role = F.coalesce("role", F.lit(""))
    same = F.md5(F.concat(F.length(role).cast("string"), F.col("role").isNull().cast("string"), role, "text"))
    at = F.struct(F.col("turn").isNotNull(), "turn")  # null first
    keyed = turns.withColumn("same", same)
    spread = (
        keyed.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).groupBy("conv_id", "same")
        .agg(F.min(at).alias("first"), F.max(at).alias("last")).where(~F.col("first").eqNullSafe(F.col("last")))
    )
    path = fresh_path(turns.sparkSession, "repeated_turns")
    spread.select("conv_id", "same", "first").write.parquet(path)
    earlier = turns.sparkSession.read.parquet(path).alias("e")
    found = keyed.alias("t").join(
        earlier, F.col("t.conv_id").eqNullSafe(F.col("e.conv_id")) & (F.col("t.same") == F.col("e.same")), "left"
    )
    repeats = F.col("e.same").isNotNull() & ~F.col("t.turn").eqNullSafe(F.col("e.first.turn"))
    return found.select("t.conv_id", "t.turn", "t.role", "t.text", repeats.alias("repeats"))


def in_order(turns: DataFrame, column: str, first: Column | None = None) -> DataFrame:
    """Conversations dealt to tasks by id, each sorted by ``first`` if given, then turn, role and text."""
    order = [F.col("conv_id"), *([] if first is None else [first]), "turn", "role", "text"]
    return (
        turns.repartition("conv_id").sortWithinPartitions(*order)
        # As text, ids and turns stay exact next to nulls.
        .select(F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text", column)
    )


PLAN_COLUMNS = ["conv_id", "block", "trail", "state", *[c.split()[0] for c in COUNTS.split(", ")], "audit", "checksum"]
PLAN_SCHEMA = f"conv_id string, block int, trail binary, state int, {COUNTS}, audit string, checksum string"


def _plan(block_turns: int):
    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, repair, current = EditTable(), None, None
        out: list[dict] = []

        def close() -> None:
            state, figures = repair.finish()
            if repair.blocks:
                out.append(figures | {"conv_id": current, "block": repair.blocks, "trail": repair.trail.tobytes(), "state": state})
            else:
                audit, _ = walk_back(repair.trail, state)
                out.append(figures | {"conv_id": current, "audit": audit + CLOSING[state]})

        for batch in batches:
            for conv_id, turn, role, text, repeats in zip(*(batch[c].array for c in batch.columns)):
                conv_id, turn, role, text = (None if pd.isna(v) else v for v in (conv_id, turn, role, text))
                if repair is None or conv_id != current:
                    if repair is not None:
                        close()
                    repair, current = Repair(table), conv_id
                repair.add(turn, role, text, repeats)
                if len(repair.trail) == block_turns:
                    out.append({"conv_id": current, "block": repair.blocks, "trail": repair.trail.tobytes()})
                    repair.trail, repair.blocks = array("I"), repair.blocks + 1
            yield pd.DataFrame(out, columns=PLAN_COLUMNS, dtype=object)
            out.clear()
        if repair is not None:
            close()
            yield pd.DataFrame(out, columns=PLAN_COLUMNS, dtype=object)

    return plan


def _walk_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edits of each block, the last block of a conversation first."""
    state = 0
    for batch in batches:
        parts = []
        for trail, end in zip(batch["trail"], batch["state"]):
            closing = ""
            if not pd.isna(end):
                state, closing = int(end), CLOSING[int(end)]
            part, state = walk_back(array("I", trail), state)
            parts.append(part + closing)
        yield batch[["conv_id", "block"]].assign(part=parts)


def plan_repairs(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Faults of each conversation of (conv_id, turn, role, text) and the cheapest edits that mend its structure.

    One row per ``conv_id``: missing turn numbers (``gaps``); turns that are
    blank, repeat an earlier one or break off (each counts for the first that
    applies); neighbours that may not follow each other (``illegal``); the
    ``cost`` of the edits; ``audit``, their initials in order (K keep, R other
    speaker, D delete, I insert), the first in ASCII order among equally cheap
    ones; and ``checksum``, the SHA-256 of the mended turns as ``role:text``
    lines.

    Turns are taken in order of turn, null first, then role and text.  A null
    text is blank and a null role no speaker, so such turns are deleted or given
    one.  A null id is a conversation of its own.  Further columns are ignored;
    an empty table gives no rows.
    """
    spark = turns.sparkSession
    id_type = turns.schema["conv_id"].dataType
    path = fresh_path(spark, "repair_plans")
    marked = seen_before(turns.select("conv_id", "turn", "role", "text"))
    in_order(marked, "repeats").mapInPandas(_plan(block_turns), PLAN_SCHEMA).write.parquet(path)
    plans = spark.read.parquet(path)
    result = [F.col("conv_id").cast(id_type), *PLAN_COLUMNS[4:]]

    blocks = plans.where("trail IS NOT NULL")
    walked = (
        blocks.select("conv_id", "block", "trail", "state").repartition("conv_id")
        .sortWithinPartitions("conv_id", F.desc("block"))
        .mapInPandas(_walk_blocks, "conv_id string, block int, part string")
        .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "part"))).alias("parts"))
        .select("conv_id", F.array_join("parts.part", "").alias("audit"))
    )
    giant = blocks.where("state IS NOT NULL").drop("audit").alias("b").join(
        walked.alias("w"), F.col("b.conv_id").eqNullSafe(F.col("w.conv_id"))
    ).select("b.*", "w.audit")
    return plans.where("trail IS NULL").select(result).unionByName(giant.select(result))


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, position, turn, role, text): the conversations after their planned edits.

    Inserted turns have an empty text and no turn number.
    """
    columns = ["conv_id", "position", "turn", "role", "text"]

    def mend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edits, done, state, position, current = "", 0, NOTHING, 0, None
        out: list[tuple] = []

        def write(turn: str | None, role: str | None, text: str, keep: bool = False) -> None:
            nonlocal state, position
            state = FOLLOWS[state][role[:1]] if keep else next_speaker(state)
            out.append((current, position, turn, role if keep else NAMES[state], text))
            position += 1

        def insert() -> None:
            nonlocal done
            while edits[done : done + 1] == INSERT:
                write(None, None, "")
                done += 1

        for batch in batches:
            for conv_id, turn, role, text, audit in zip(*(batch[c].array for c in batch.columns)):
                insert()  # at a plan, these close the conversation before
                if not pd.isna(audit):
                    edits, done, state, position, current = audit, 0, NOTHING, 0, None if pd.isna(conv_id) else conv_id
                    continue
                if edits[done] != DELETE:
                    write(None if pd.isna(turn) else turn, role, text, edits[done] == KEEP)
                done += 1
            yield pd.DataFrame(out, columns=columns, dtype=object)
            out.clear()
        insert()
        yield pd.DataFrame(out, columns=columns, dtype=object)

    # A plan has no turn of its own and sorts before all turns of its conversation.
    rows = turns.select("conv_id", "turn", "role", "text", F.lit(None).cast("string").alias("audit"))
    both = rows.unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
    return in_order(both, "audit", first=F.col("audit").isNull()).mapInPandas(
        mend, "conv_id string, position bigint, turn string, role string, text string"
    ).withColumns({c: F.col(c).cast(turns.schema[c].dataType) for c in ("conv_id", "turn")})
