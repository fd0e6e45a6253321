"""Repair of damaged conversations at the lowest cost.

A well-formed conversation is empty, or an optional system turn and then user
and assistant turns by turns, ending with the assistant. What a repair costs
depends only on the role and fault of every turn, written as one letter each:
the conversation's signature. Few signatures are distinct, and many end alike.

The signatures are therefore kept in an automaton that is built from the end, in
which equal rests are one node, whatever conversation they belong to. For each
node and each state of the grammar, the cost to the end and the first edit of
the best way there are found once; an audit is read by following these edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

# A turn that has to go; other turns are written by the initial of their role, in capitals if cut short.
GONE = "x"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
OTHER_ROLE = "o"

# States of the grammar, by what stands before: nothing, the system, a user, an assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# The only turn that a state lets follow, but for a system turn at the start.
FOLLOWS = {NOTHING: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}

# An automaton of more nodes starts afresh with the next signature, which bounds a worker's memory.
MOST_NODES = 1_000_000
# A signature that very many conversations share is joined in so many parts.
SHARES = 16

_SPACE = r"[\x20\x09-\x0D]"


class RepairAutomaton:
    """Signatures that share their ends, with the best repair from every node on."""

    def __init__(self):
        self.nodes: dict[tuple[str, int], int] = {}
        # For each node: the node of the rest; then for each state its cost to the end, next edit and state after it.
        self.rest = [-1]
        self.best = [((0, "", NOTHING), (2 * INSERT_COST, INSERT, USER), (INSERT_COST, INSERT, ASSISTANT), (0, "", ASSISTANT))]

    def node(self, letter: str, rest: int) -> int:
        """The node of a turn before a known rest."""
        found = self.nodes.get((letter, rest))
        if found is None:
            found = self.nodes[letter, rest] = len(self.rest)
            self.rest.append(rest)
            self.best.append(self._solve(letter, self.best[rest]))
        return found

    def _solve(self, letter: str, after: tuple) -> tuple:
        """The best edit in each state; of equally cheap ones, that with the lowest letter."""
        role, extra = letter.lower(), TRUNCATED_COST if letter.isupper() else 0
        direct = []
        for state, (follower, reached) in FOLLOWS.items():
            ways = [(DELETE_COST + after[state][0], DELETE, state)]
            if letter != GONE:
                ways.append((REROLE_COST + extra + after[reached][0], REROLE, reached))
                if role == follower:
                    ways.append((extra + after[reached][0], KEEP, reached))
                elif role == "s" and state == NOTHING:
                    ways.append((extra + after[SYSTEM][0], KEEP, SYSTEM))
            direct.append(min(ways))
        # Two insertions in a row lead back to the same state, or to one from which no third can pay.
        best = direct
        for _ in range(2):
            best = [
                min(best[state], (INSERT_COST + best[reached][0], INSERT, reached)) for state, (_, reached) in FOLLOWS.items()
            ]
        return tuple(best)

    def audit(self, signature: str) -> tuple[int, str]:
        """The lowest cost of a repair, and its edits in order."""
        if len(self.rest) > MOST_NODES:
            self.__init__()
        node = 0
        for letter in reversed(signature):
            node = self.node(letter, node)
        cost, edits, state = self.best[node][NOTHING][0], [], NOTHING
        while True:
            _, edit, reached = self.best[node][state]
            if not edit:
                return cost, "".join(edits)
            edits.append(edit)
            state = reached
            if edit != INSERT:
                node = self.rest[node]


def _marked(turns: DataFrame, key: str) -> DataFrame:
    """Turns with a number that tells different ones apart, in one partition for each conversation."""
    role, text = F.col("role").cast("string"), F.col("text").cast("string")
    whole = F.concat_ws(":", F.coalesce(F.length(role), F.lit(-1)), role, F.lit(""), text)
    return turns.select(
        F.col(key).alias("conversation"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
        F.unhex(F.sha2(whole, 256)).alias("mark"),
    )


def _fault_free_letter() -> Column:
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    return F.when(initial.isin(*ROLES), initial).otherwise(OTHER_ROLE)


ORDER = ("turn", "role", "mark")
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")
LEGAL = ("su", "ua", "au")


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of turns in order: its counts and its signature."""
    names = ["conversation", *COUNTS, "signature"]
    current, letters = None, bytearray()
    first = last = before = None
    distinct = blank = duplicate = truncated = illegal = 0
    kind = None

    def row() -> list:
        gaps = last - first + 1 - distinct if distinct else 0
        return [current[0], gaps, blank, duplicate, truncated, illegal, letters.decode()]

    def packed(rows: list[list]) -> pa.RecordBatch:
        kinds = [kind, *[pa.int64()] * len(COUNTS), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    for batch in batches:
        kind, done = batch.column(0).type, []
        for conversation, turn, initial, letter, is_blank, is_cut, repeats in zip(*[c.to_pylist() for c in batch.columns]):
            if current is None or current[0] != conversation:
                if current is not None:
                    done.append(row())
                current, letters = (conversation,), bytearray()
                first = last = before = None
                distinct = blank = duplicate = truncated = illegal = 0
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            illegal += before is not None and before + initial not in LEGAL
            before = initial
            if is_blank or repeats:
                blank, duplicate, letter = blank + is_blank, duplicate + (not is_blank), GONE
            elif is_cut:
                truncated, letter = truncated + 1, letter.upper()
            letters += letter.encode()
        if done:
            yield packed(done)
    if current is not None:
        yield packed([row()])


def inspect_conversations(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Faults of every conversation: ``key``, ``gaps, blank, duplicate, truncated, illegal`` and ``signature``.

    ``turns`` has ``key``, ``turn``, ``role`` and ``text``; a conversation is taken by turn, missing turn numbers first,
    then by role and a digest of the text. A turn counts as blank (white space only or null), else as duplicate (an earlier turn has its role and
    text), else as truncated (its last visible character is none of ``.!?``). ``gaps`` are missing turn numbers,
    ``illegal`` neighbours whose roles cannot follow one another. Only digests of texts are moved, and a conversation of
    any length passes through its task row by row. No turns give no rows.
    """
    kind = turns.schema[key].dataType.simpleString()
    text = F.coalesce("text", F.lit(""))
    lean = _marked(turns, key).select(
        "conversation", "turn", "role", "mark",
        (F.regexp_replace(text, _SPACE, "") == "").alias("is_blank"),
        (~text.rlike(rf"[.!?]{_SPACE}*\z")).alias("is_cut"),
    )
    earlier = F.row_number().over(Window.partitionBy("conversation", "mark").orderBy("turn")) > 1
    ordered = lean.repartition("conversation").withColumn("repeats", earlier).sortWithinPartitions("conversation", *ORDER)
    columns = ordered.select(
        "conversation", "turn", F.coalesce(F.substring("role", 1, 1), F.lit("")).alias("initial"),
        _fault_free_letter().alias("letter"), "is_blank", "is_cut", "repeats",
    )
    counts = ", ".join(f"{name} bigint" for name in COUNTS)
    found = columns.mapInArrow(_summarise, f"conversation {kind}, {counts}, signature string")
    return found.withColumnRenamed("conversation", key)


def plan_repairs(signatures: DataFrame) -> DataFrame:
    """The cheapest repair of every distinct ``signature``: ``signature, cost, audit``.

    Signatures that end alike are brought together, so that they share their nodes.
    """

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = RepairAutomaton()
        for batch in batches:
            found = [automaton.audit(signature) for signature in batch.column(0).to_pylist()]
            costs, audits = pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), costs, audits], ["signature", "cost", "audit"])

    distinct = signatures.select("signature").distinct()
    from_end = distinct.withColumn("from_end", F.reverse("signature"))
    near = from_end.repartitionByRange("from_end").sortWithinPartitions("from_end").select("signature")
    return near.mapInArrow(audit, "signature string, cost bigint, audit string")


def audit_conversations(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Faults of every conversation and its cheapest repair: the columns of ``inspect_conversations``, ``cost``, ``audit``.

    ``audit`` has one letter for each edit in order: keep, delete or rerole the next turn, or insert an empty one.
    Blank and duplicate turns are always deleted. Of equally cheap repairs the one with the lowest letters is taken.
    """
    found = inspect_conversations(turns, key)
    plans = plan_repairs(found).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    shared = found.withColumn("share", F.pmod(F.xxhash64(key), F.lit(SHARES)).cast("int"))
    return shared.join(plans, ["signature", "share"]).select(key, *COUNTS, "signature", "cost", "audit")


def repair_conversations(turns: DataFrame, audits: DataFrame, key: str = "conv_id") -> DataFrame:
    """The turns of every repaired conversation in order: ``key, position, role, text, edit``.

    ``audits`` has ``key`` and ``audit``, as ``audit_conversations`` finds them for the same turns. Inserted turns have
    an empty text. A conversation whose turns are all deleted has no rows. The rows of a conversation follow one another
    in the result, which ``digest_conversations`` relies on.
    """
    kind = turns.schema[key].dataType.simpleString()
    texts = _marked(turns, key).withColumn("audit", F.lit(None).cast("string"))
    plans = audits.select(F.col(key).alias("conversation"), "audit")
    both = texts.withColumn("is_turn", F.lit(True)).unionByName(plans.withColumn("is_turn", F.lit(False)), allowMissingColumns=True)
    ordered = both.repartition("conversation").sortWithinPartitions("conversation", "is_turn", *ORDER)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, place, position, state = "", 0, 0, NOTHING
        for batch in batches:
            done: list[tuple] = []

            def put(conversation, role: str | None, text: str, edit: str) -> None:
                nonlocal position, state
                follower, reached = FOLLOWS[state]
                if edit == KEEP and role[0] == "s":
                    reached = SYSTEM
                done.append((conversation, position, role if edit == KEEP else ROLES[follower], text, edit))
                position, state = position + 1, reached

            def insert(conversation) -> None:
                nonlocal place
                while audit[place : place + 1] == INSERT:
                    put(conversation, None, "", INSERT)
                    place += 1

            for conversation, is_turn, role, text, plan in zip(*[c.to_pylist() for c in batch.columns]):
                if not is_turn:
                    audit, place, position, state = plan, 0, 0, NOTHING
                else:
                    edit, place = audit[place], place + 1
                    if edit != DELETE:
                        put(conversation, role, text, edit)
                # Insertions follow the turn before them; those before the first turn come with the plan.
                insert(conversation)
            if done:
                kinds = [batch.column(0).type, pa.int64(), pa.string(), pa.string(), pa.string()]
                columns = [pa.array(c, k) for c, k in zip(zip(*done), kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["conversation", "position", "role", "text", "edit"])

    columns = ordered.select("conversation", "is_turn", "role", "text", "audit")
    found = columns.mapInArrow(repair, f"conversation {kind}, position bigint, role string, text string, edit string")
    return found.withColumnRenamed("conversation", key)


def digest_conversations(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """SHA-256 of every conversation written as ``role:text`` lines: ``key, sha256``.

    Takes what ``repair_conversations`` returns, without a shuffle in between.
    """
    kind = repaired.schema[key].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, hashed, key_type = None, None, None
        for batch in batches:
            done, key_type = [], batch.column(0).type
            for conversation, position, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                if position == 0:
                    if hashed is not None:
                        done.append((current, hashed.hexdigest()))
                    current, hashed = conversation, hashlib.sha256()
                else:
                    hashed.update(b"\n")
                hashed.update(f"{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), (key_type, pa.string()))], ["conversation", "sha256"])
        if hashed is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], key_type), pa.array([hashed.hexdigest()])], ["conversation", "sha256"])

    found = repaired.select(F.col(key).alias("conversation"), "position", "role", "text").mapInArrow(digest, f"conversation {kind}, sha256 string")
    return found.withColumnRenamed("conversation", key)
