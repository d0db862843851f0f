"""Repairs the order of roles in conversations, and drops blank and repeated turns, at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  Turns may be kept, given another role, deleted or
inserted; each edit has a price.  What a turn allows depends only on its role's
initial and its fault, so a conversation is a short string of such signs.

Equal endings of these strings are one path of an automaton shared by all
conversations: the distinct strings are sorted from their ends, and each string
adds only the nodes that its neighbour lacks.  A node holds, for each state of
the grammar, the cost to go and the first edit on the best way.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from os.path import commonprefix

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportlens.session import run_dir, write_table

#: What each edit costs, and a turn that stays although its text is cut off.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
WHITE = " \t\n\x0b\f\r"
#: The role that an inserted or changed turn takes after one with this initial; user otherwise.
AFTER = {"u": "assistant"}
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")
REPAIRED = ["conv_id", "place", "turn", "role", "text", "edit"]
_SORTED = (("turn", "long"), ("role", "string"), ("text", "string"), ("digest", "string"))
#: States of the grammar: at the start, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Which role a state asks for, and the state that it leads to.
NEXT = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
#: Cost to go and first edit of each state.
Node = list[tuple[int, str]]


def _with_inserts(node: Node) -> Node:
    """The node's values when turns may be inserted first; the cheapest way, then the least letter."""
    insert = lambda state: (INSERT + node[NEXT[state][1]][0], "I")
    for state in (USER, ASSISTANT):
        node = [min(value, insert(state)) if state == k else value for k, value in enumerate(node)]
    return [min(value, insert(state)) for state, value in enumerate(node)]


#: Nothing is left: the last pair must be complete.
END = _with_inserts([(0, ""), (1 << 30, ""), (1 << 30, ""), (0, "")])


def step_back(sign: str, after: Node) -> Node:
    """The node of an ending that begins with ``sign``, from the node of the rest.

    Signs are ``x`` for a turn that must go, else the role's initial (``o`` for
    others), in upper case if the text is cut off.
    """
    role, extra = sign.lower(), CUT_OFF if sign.isupper() else 0
    node = []
    for state in range(4):
        wanted, then = NEXT[state]
        ways = [(DELETE + after[state][0], "D")]
        if sign != "x":
            ways.append((REROLE + extra + after[then][0], "R"))
            if role == wanted:
                ways.append((extra + after[then][0], "K"))
            if role == "s" and state == START:
                ways.append((extra + after[SYSTEM][0], "K"))
        node.append(min(ways))
    return _with_inserts(node)


def _follow(signs: str, path: list[Node]) -> str:
    """The edits on the best way; ``path`` holds the nodes of all endings, the whole string's last."""
    state, edits = START, []
    for k in range(len(signs) + 1):
        node = path[len(signs) - k]
        while node[state][1] == "I":
            edits.append("I")
            state = NEXT[state][1]
        edit = node[state][1]
        edits.append(edit)
        if edit == "K" and signs[k].lower() == "s":
            state = SYSTEM
        elif edit in ("K", "R"):
            state = NEXT[state][1]
    return "".join(edits)


def cheapest_edits(signs: list[str]) -> list[tuple[int, str]]:
    """Cost and edits of each string; strings sorted from their ends share most of the work."""
    found, path, last = [], [END], ""
    for string in signs:
        backwards = string[::-1]
        del path[len(commonprefix([last, backwards])) + 1 :]
        for sign in backwards[len(path) - 1 :]:
            path.append(step_back(sign, path[-1]))
        found.append((path[-1][START][0], _follow(string, path)))
        last = backwards
    return found


def _solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        cost, audit = zip(*cheapest_edits(batch["signs"].tolist())) if len(batch) else ((), ())
        yield pd.DataFrame({"signs": batch["signs"], "cost": cost, "audit": audit})


def _readable(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` without nulls in the last two, and the text's ``digest``."""
    role, text = (F.coalesce(name, F.lit(" ")) for name in ("role", "text"))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.md5(text).alias("digest"))


def _in_order() -> list[Column]:
    """How the turns of a conversation follow each other."""
    return [F.asc_nulls_first("turn"), F.asc("role"), F.asc("digest")]


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation its faults and the cheapest edits that make it sound.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored, null roles and texts read as one space.  Turns follow each other by
    number, null first; those with equal numbers by role, then by a digest of
    the text.  A turn's first fault counts: ``blank``, ``duplicate`` of an
    earlier one, or ``truncated``, without an end mark.  ``gaps`` counts missing
    numbers, ``illegal`` neighbours whose roles may not follow each other.
    ``audit`` has a letter for each edit, K for keep, R for another role, D for
    delete and I for insert; of equally cheap ways it is the first in the alphabet.

    Texts are not shuffled, and a conversation takes one character a turn.
    """
    folder = run_dir(turns.sparkSession, "conversation_repair")
    stripped = F.rtrim("text", F.lit(WHITE))
    before = Window.partitionBy("conv_id").orderBy(*_in_order())
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    initial = F.substring("role", 1, 1)
    seen = (
        _readable(turns)
        .select(
            *("conv_id", "turn", "role", "digest"),
            (stripped == "").alias("blank"),
            F.substring(stripped, -1, 1).isin(".", "!", "?").alias("ended"),
        )
        .repartition("conv_id")
        .withColumn("duplicate", ~F.col("blank") & (F.row_number().over(same) > 1))
        .withColumn("truncated", ~F.col("blank") & ~F.col("duplicate") & ~F.col("ended"))
        .withColumn("place", F.row_number().over(before))
        .withColumn("illegal", ~F.concat(F.lag(initial).over(before), initial).isin("su", "ua", "au"))
        .withColumn("new_turn", F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(before)))
    )
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    sign = F.when(F.col("blank") | F.col("duplicate"), "x").when(F.col("truncated"), F.upper(known)).otherwise(known)
    signs = F.transform(F.sort_array(F.collect_list(F.struct("place", sign.alias("sign")))), lambda x: x["sign"])
    missing = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    conversations = write_table(
        seen.groupBy("conv_id").agg(
            F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"),
            *(F.count_if(name).alias(name) for name in COUNTS[1:]),
            F.array_join(signs, "").alias("signs"),
        ),
        f"{folder}/conversations",
    )
    edits = write_table(
        conversations.select("signs")
        .distinct()
        .repartitionByRange(F.reverse("signs"))
        .sortWithinPartitions(F.reverse("signs"))
        .mapInPandas(_solved, "signs string, cost long, audit string"),
        f"{folder}/edits",
    )
    return write_table(conversations.join(edits, "signs").drop("signs"), f"{folder}/audits")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired turns; each conversation begins with a row that holds its edits."""
    conversation, edits, at, place, last, kind = None, "", 0, 0, "", pa.null()
    made: list[tuple] = []

    def put(turn: int | None, role: str, text: str) -> None:
        nonlocal at, place, last
        made.append((conversation, place, turn, role, text, edits[at]))
        at, place, last = at + 1, place + 1, role[:1]

    def insert() -> None:
        while edits[at : at + 1] == "I":
            put(None, AFTER.get(last, "user"), "")

    def done() -> Iterator[pa.RecordBatch]:
        if made:
            kinds = [kind, pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*made), kinds)), REPAIRED)
            made.clear()

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for key, audit, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            insert()
            if audit is not None:
                conversation, edits, at, place, last = key, audit, 0, 0, ""
            elif edits[at] == "D":
                at += 1
            else:
                put(turn, role if edits[at] == "K" else AFTER.get(last, "user"), text)
        yield from done()
    insert()
    yield from done()


def repair_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of sound conversations: ``conv_id``, ``place`` from 0, ``turn``, ``role``, ``text`` and ``edit``.

    ``audits`` comes from ``audit_conversations``.  Inserted turns have an empty
    text and no number.  The rows of a conversation lie together and in order,
    and stream through a task, so one of any length fits.
    """
    empty = (F.lit(None).cast(kind).alias(name) for name, kind in _SORTED)
    begin = audits.select("conv_id", "audit", *empty)
    rows = _readable(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), *(n for n, _ in _SORTED))
    key = turns.schema["conv_id"].dataType.simpleString()
    return (
        begin.union(rows)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("audit").isNull(), *_in_order())
        .select("conv_id", "audit", "turn", "role", "text")
        .mapInArrow(_edited, f"conv_id {key}, place long, turn long, role string, text string, edit string")
    )


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each conversation's lines, which come in order."""
    conversation, digest, found = None, None, []
    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for key, place, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "place", "role", "text"))):
            if place == 0:
                if digest:
                    found.append((conversation, digest.hexdigest()))
                conversation, digest = key, sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        if found:
            ids, digests = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests)], ["conv_id", "repaired_sha256"])
            found = []
    if digest:
        last = [pa.array([conversation], kind), pa.array([digest.hexdigest()])]
        yield pa.RecordBatch.from_arrays(last, ["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation its faults, the cost and letters of its edits, and a digest of its repaired lines.

    A line is ``role:text``.  ``conversations`` may name further ``conv_id``
    that have no turns; they have no faults and nothing to edit.
    """
    audits = audit_conversations(turns)
    key = turns.schema["conv_id"].dataType.simpleString()
    digests = repair_turns(turns, audits).mapInArrow(_hashed, f"conv_id {key}, repaired_sha256 string")
    wanted = (audits if conversations is None else conversations).select("conv_id").distinct().alias("wanted")
    same = lambda other: F.col("wanted.conv_id").eqNullSafe(F.col(f"{other}.conv_id"))
    return (
        wanted.join(audits.alias("audits"), same("audits"), "left")
        .join(digests.alias("digests"), same("digests"), "left")
        .select(
            "wanted.conv_id",
            *(F.coalesce(name, F.lit(0)).alias(name) for name in (*COUNTS, "cost")),
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        )
    )
