"""Repairing the structure of conversations: who speaks when.

A well-formed conversation may open with a system turn and then alternates
between user and assistant, ending with the assistant; an empty one will do too.
Turns can be kept, given the other role, deleted, or inserted. The turns are
aligned with every feasible length of the alternating pattern by Wagner-Fischer
edit distance. The cheapest alignment so far bounds both the lengths that are
still feasible and, as in Ukkonen's algorithm, the band of the table that is
filled. Of equally cheap alignments, the one whose audit sorts first is taken.

Long conversations are cut into pieces that are aligned on their own, for every
way to enter and leave the pattern, and joined by their small results. So one
conversation may hold a large share of all turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gagetrail.llm.shuffle import slice_count, staged
from gagetrail.session import ship_package

SPACE = " \t\n\x0b\f\r"
#: Turns that are aligned at once.
PIECE = 32
#: What an edit costs. An undeleted truncated turn costs TRUNCATED more.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Where in the pattern one is: at its beginning, after the system turn, after a whole exchange, after a user turn.
BEGIN, SYSTEM, EXCHANGE, ASKED = "BSEU"
#: The pattern from a first turn on, and the places from which it can start.
PATTERNS = {"u": (BEGIN, SYSTEM, EXCHANGE), "a": (ASKED,), "s": (BEGIN,)}
ROLES = {"u": "user", "a": "assistant"}
#: (cost, audit, number of edits in each piece, place before each piece)
Path = tuple[int, str, tuple[int, ...], tuple[str, ...]]


def gap(turns: int, wanted: int) -> int:
    """The least cost of making ``turns`` turns as many as ``wanted``."""
    return DELETE * (turns - wanted) if turns > wanted else INSERT * (wanted - turns)


def cheapest_edits(turns: str, target: str, limit: int) -> tuple[int, str] | None:
    """Cost and audit of the cheapest alignment of ``turns`` with the roles ``target``, if it costs no more than ``limit``.

    Turns are role initials, in upper case if truncated, or ``-`` if they must go.
    """
    n, m = len(turns), len(target)
    band = [d for d in range(-n, m + 1) if gap(0, d) + gap(n, m - d) <= limit]
    never = limit + 1
    cost = {(n, m): 0}
    match = {}
    for i in range(n, -1, -1):
        for d in reversed(band):
            j = i + d
            if not 0 <= j <= m or i == n and j == m:
                continue
            best = never
            if i < n:
                best = cost.get((i + 1, j), never) + DELETE
                if j < m and (turn := turns[i]) != "-":
                    role = turn.lower()
                    if role == target[j] or target[j] != "s":
                        match[i, j] = (role != target[j]) * REROLE + (turn != role) * TRUNCATED
                        best = min(best, cost.get((i + 1, j + 1), never) + match[i, j])
            if j < m and target[j] != "s":
                best = min(best, cost.get((i, j + 1), never) + INSERT)
            if best < never:
                cost[i, j] = best
    if (0, 0) not in cost:
        return None
    audit, i, j = [], 0, 0
    while (i, j) != (n, m):  # of equally cheap edits the one that sorts first
        left = cost[i, j]
        if i < n and cost.get((i + 1, j), never) + DELETE == left:
            audit.append("D")
            i += 1
        elif j < m and target[j] != "s" and cost.get((i, j + 1), never) + INSERT == left:
            audit.append("I")
            j += 1
        else:
            audit.append("K" if turns[i].lower() == target[j] else "R")
            i, j = i + 1, j + 1
    return cost[0, 0], "".join(audit)


@lru_cache(maxsize=1 << 16)
def alignments(turns: str) -> dict[tuple[str, str], tuple[int, str]]:
    """The cheapest edits of some consecutive turns for every place in the pattern before and after them."""
    nothing = DELETE * len(turns), "D" * len(turns)
    found = {(x, x): nothing for x in (BEGIN, SYSTEM, EXCHANGE, ASKED)}
    left = sum(t != "-" for t in turns)
    for first, entries in PATTERNS.items():
        alternating = "ua" if first != "a" else "au"
        best: dict[str, tuple[int, str]] = {}
        lengths = sorted(range(1, 2 * len(turns) + 4), key=lambda m: (gap(left, m), m))
        for m in lengths:
            target = (alternating * m)[:m] if first != "s" else "s" + (alternating * m)[:m - 1]
            after = {"u": ASKED, "a": EXCHANGE, "s": SYSTEM}[target[-1]]
            least = gap(left, m) + DELETE * (len(turns) - left)
            limit = best[after][0] if after in best else (REROLE + TRUNCATED + DELETE) * len(turns) + INSERT * (m + 1)
            if least <= limit and (edits := cheapest_edits(turns, target, limit)):
                best[after] = min(best.get(after, edits), edits)
        for after, edits in best.items():
            for before in entries:
                found[before, after] = min(found.get((before, after), edits), edits)
    return found


def joined(x: dict[tuple[str, str], Path], y: dict[tuple[str, str], Path]) -> dict[tuple[str, str], Path]:
    """The cheapest edits of two neighbouring stretches of turns."""
    found: dict[tuple[str, str], Path] = {}
    for (before, between), one in x.items():
        for (entry, after), other in y.items():
            if entry == between:
                path = tuple(a + b for a, b in zip(one, other))
                found[before, after] = min(found.get((before, after), path), path)
    return found


def whole_repair(pieces: list[dict[tuple[str, str], Path]]) -> Path:
    """The cheapest edits of a whole conversation, from those of its pieces."""
    while len(pieces) > 1:
        pieces = [joined(*pieces[i:i + 2]) if i + 1 < len(pieces) else pieces[i] for i in range(0, len(pieces), 2)]
    return min(pieces[0][end] for end in ((BEGIN, BEGIN), (BEGIN, EXCHANGE)) if end in pieces[0])


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def batches_of(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    part: list[dict] = []
    for row in rows:
        part.append(row)
        if len(part) == 4096:
            yield pa.RecordBatch.from_pylist(part, schema)
            part = []
    yield pa.RecordBatch.from_pylist(part, schema)


TURN = pa.struct([("role", pa.string()), ("text_key", pa.int64())])
EDITS = pa.struct([("before", pa.string()), ("after", pa.string()), ("cost", pa.int64()), ("audit", pa.string())])
PIECES = pa.schema([("conv_id", pa.int64()), ("piece", pa.int64()), ("initials", pa.string()), ("faults", pa.string()),
                    ("numbers", pa.list_(pa.int64())), ("ways", pa.list_(EDITS)), ("turns", pa.list_(TURN))])
REPAIRS = pa.schema([("conv_id", pa.int64()), ("piece", pa.int64()), ("place", pa.string()), ("edits", pa.string()), *[
    (x, pa.int64()) for x in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string())])
PIECES_DDL = ("conv_id long, piece long, initials string, faults string, numbers array<long>, "
              "ways array<struct<before: string, after: string, cost: long, audit: string>>, turns array<struct<role: string, text_key: long>>")
REPAIRS_DDL = ("conv_id long, piece long, place string, edits string, gaps long, blank long, duplicate long, truncated long, "
               "illegal long, cost long, audit string")


def marked(initials: str, faults: str) -> str:
    """Turns as ``cheapest_edits`` reads them."""
    show = {"t": str.upper, "-": str, "b": lambda _: "-", "d": lambda _: "-"}
    return "".join(show[f](i if i in "uas" else "x") for i, f in zip(initials, faults))


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in order, put together in pieces of one conversation each, with the cheapest edits of each piece."""

    def pieces() -> Iterator[dict]:
        number = TaskContext.get().partitionId() << 32
        last = None
        for conv_id, turns in groupby(rows_of(batches), itemgetter("conv_id")):
            while part := [t for _, t in zip(range(PIECE), turns)]:
                number += 1
                faults = []
                for t in part:
                    same = (conv_id, t["turn"], t["role"], t["text_key"])
                    faults.append("d" if t["fault"] != "b" and same == last else t["fault"])
                    last = same
                initials = "".join(t["role"][:1] or " " for t in part)
                yield {"conv_id": conv_id, "piece": number, "initials": initials, "faults": "".join(faults),
                       "numbers": [t["turn"] for t in part if t["turn"] is not None],
                       "ways": [{"before": x, "after": y, "cost": cost, "audit": audit}
                                for (x, y), (cost, audit) in alignments(marked(initials, "".join(faults))).items()],
                       "turns": [{"role": t["role"], "text_key": t["text_key"]} for t in part]}

    yield from batches_of(pieces(), PIECES)


def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each piece that are cheapest for its whole conversation; the first one also has the conversation's figures."""

    def repairs() -> Iterator[dict]:
        for conv_id, rows in groupby(rows_of(batches), itemgetter("conv_id")):
            names, paths, faults, initials = [], [], "", []
            lowest = highest = None
            different = 0
            for r in rows:
                names.append(r["piece"])
                paths.append({(w["before"], w["after"]): (w["cost"], w["audit"], (len(w["audit"]),), (w["before"],)) for w in r["ways"]})
                faults += r["faults"]
                initials.append(r["initials"])
                if numbers := r["numbers"]:
                    different += len(set(numbers)) - (numbers[0] == highest)
                    lowest, highest = numbers[0] if lowest is None else lowest, numbers[-1]
            order = "".join(initials)
            cost, audit, lengths, places = whole_repair(paths)
            figures = {"gaps": highest - lowest + 1 - different if different else 0, "blank": faults.count("b"), "duplicate": faults.count("d"),
                       "truncated": faults.count("t"), "illegal": sum(x + y not in ("su", "ua", "au") for x, y in zip(order, order[1:])),
                       "cost": cost, "audit": audit}
            at = 0
            for name, length, place in zip(names, lengths, places):
                yield {"conv_id": conv_id, "piece": name, "place": place, "edits": audit[at:at + length], **figures}
                at, figures = at + length, {}

    yield from batches_of(repairs(), REPAIRS)


def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that are left of each piece after its edits, with the role they had and the one they get."""
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("old_role", pa.string()), ("text_key", pa.int64()), ("role", pa.string())])

    def turns() -> Iterator[dict]:
        for r in rows_of(batches):
            old, wanted = iter(r["turns"]), "a" if r["place"] == ASKED else "u"
            for k, edit in enumerate(r["edits"]):
                turn = {"role": None, "text_key": None} if edit == "I" else next(old)
                if edit == "D":
                    continue
                role = turn["role"] if edit == "K" else ROLES[wanted]
                wanted = "a" if role.startswith("u") else "u"
                # A piece has fewer than 2**8 edits: its turns, and at most two insertions for each.
                yield {"conv_id": r["conv_id"], "place": (r["piece"] << 8) + k, "old_role": turn["role"], "text_key": turn["text_key"], "role": role}

    yield from batches_of(turns(), schema)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of every conversation: its figures, and its turns afterwards.

    ``turns`` needs ``conv_id`` (integer), ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are in the order of ``turn``, nulls first, then of role and of
    a hash of the text. A null role or text counts as empty. Rows without
    ``conv_id`` are left out.

    A turn is ``blank`` without any character but white space, a ``duplicate`` if an
    earlier turn has its role and text, and ``truncated`` if it does not end in one
    of ``.!?``; the first that holds counts. Blank and duplicate turns have to go.

    The first DataFrame has a row per conversation: ``conv_id``, ``gaps`` (missing
    numbers between its first and last turn), ``blank``, ``duplicate``, ``truncated``,
    ``illegal`` (neighbouring roles that must not follow each other), ``cost`` and
    ``audit``, the initials of the edits in order: keep, rerole, delete, insert. The
    second has ``conv_id``, ``place`` (orders the turns), ``role`` and ``text``; an
    inserted turn has an empty text.
    """
    ship_package(turns.sparkSession)
    body = F.btrim("text", F.lit(SPACE))
    texts = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    fault = F.when(body == "", "b").when(F.right(body, F.lit(1)).isin(".", "!", "?"), "-").otherwise("t")
    small = texts.select("conv_id", "turn", "role", "text_key", fault.alias("fault"))
    number = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    same = ["conv_id", "role", "text_key"]
    first = small.groupBy(*same).agg(F.min(number).alias("earliest"), F.max(number).alias("latest")).filter("earliest < latest")
    judged = small.join(first.select(*same, "earliest"), same, "left").select(
        "conv_id", "turn", "role", "text_key", F.when((F.col("fault") != "b") & (number > F.col("earliest")), "d").otherwise(F.col("fault")).alias("fault"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text_key"]
    # A fixed number of tasks: the rows are small, but the work on them is not.
    tasks = slice_count(texts)
    pieces = staged(judged.repartitionByRange(tasks, *order).sortWithinPartitions(*order).mapInArrow(cut, PIECES_DDL), "conversation-pieces")
    repairs = staged(pieces.drop("turns").repartition(tasks, "conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(choose, REPAIRS_DDL),
                     "conversation-repairs")
    figures = repairs.filter("audit IS NOT NULL").drop("piece", "place", "edits")
    left = pieces.select("piece", "turns").join(repairs.select("conv_id", "piece", "place", "edits"), "piece").select(
        "conv_id", "piece", "place", "edits", "turns").mapInArrow(applied, "conv_id long, place long, old_role string, text_key long, role string")
    known = texts.groupBy("conv_id", F.col("role").alias("old_role"), "text_key").agg(F.first("text").alias("text"))
    repaired = left.join(known, ["conv_id", "old_role", "text_key"], "left")
    return figures, repaired.select("conv_id", "place", "role", F.coalesce("text", F.lit("")).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines in the order of ``place``, read as a stream."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[dict]:
            for conv_id, rows in groupby(rows_of(batches), itemgetter("conv_id")):
                digest, between = hashlib.sha256(), ""
                for r in rows:
                    digest.update(f"{between}{r['role']}:{r['text']}".encode())
                    between = "\n"
                yield {"conv_id": conv_id, "sha256": digest.hexdigest()}

        yield from batches_of(digests(), pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())]))

    ordered = turns.select("conv_id", "place", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.mapInArrow(run, "conv_id long, sha256 string")
