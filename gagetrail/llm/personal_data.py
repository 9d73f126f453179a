"""Finding e-mail addresses, IP addresses, card and phone numbers, also disguised ones.

Plainly written identifiers are found in the text itself. Disguised ones are
found in a normalised copy: lookalike letters and digits of other scripts become
ASCII, invisible characters go, spelled digits become digits, and "(at)" or "dot"
become "@" and ".". Each rewriting step keeps, for every piece it changes, where
that piece began and ended in its input, so that what is found in the copy is
reported by its place in the source text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gagetrail.llm.words import text_slices
from gagetrail.session import ship_package

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of other scripts that look like the ASCII letters below them.
LOOKALIKES = dict(zip("АВЕЅІЈКМНОРСТУХаеѕіјорсухԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοѵһӏ",
                      "ABESIJKMHOPCTYXaesijopcyxdqwABEZHIKMNOPTYXovhl"))
#: Full-width forms of the ASCII characters, and dots and hyphens of other widths.
WIDE = {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)} | dict.fromkeys("。․", ".") | dict.fromkeys("‐‑‒–−", "-") | {" ": " ", "　": " "}
INVISIBLE = "­​‌‍⁠﻿"
#: Digits 0 to 9 as words, in English, German, French and Spanish.
DIGIT_WORDS = [line.split() for line in (
    "zero one two three four five six seven eight nine", "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf", "cero uno dos tres cuatro cinco seis siete ocho nueve")]
SPELLED = {word: str(i) for words in DIGIT_WORDS for i, word in enumerate(words)} | {"oh": "0", "plus": "+"}
DIGIT = "(?:" + "|".join(sorted(SPELLED, key=len, reverse=True)) + "|[0-9])"
#: Spelled digits count only in a row with others; single ones are words of the text.
DIGIT_ROW = re.compile(rf"(?<![^\W_])(?:{DIGIT}[ ,-]{{1,2}}){{3,}}{DIGIT}(?![^\W_])")
LETTERS = re.compile(r"[^\W\d_]+")
ROW_PART = re.compile(r"[^\W\d_]+[ ,-]*|[ ,-]+")
NAME = r"[A-Za-z0-9_%+-]++"
#: "at" and "dot" in brackets stand for their signs anywhere, bare ones only if both are there: name at host dot com.
DISGUISED_ADDRESS = re.compile(
    rf"(?<![A-Za-z0-9._%+-]){NAME}(?:(?:\.| dot | ?[(\[{{<] ?(?:dot|\.) ?[)\]}}>] ?){NAME}){{0,4}}"
    rf"(?: ?[(\[{{<] ?(?:at|@) ?[)\]}}>] ?{NAME}(?:(?:\.| dot | ?[(\[{{<] ?(?:dot|\.) ?[)\]}}>] ?)[A-Za-z0-9-]+)+"
    rf"|(?: at | ?@ ?){NAME}(?:(?: dot | ?[(\[{{<] ?(?:dot|\.) ?[)\]}}>] ?)[A-Za-z0-9-]+)+)", re.I)
#: What every disguised address has.
HINT = re.compile(r"[(\[{<] ?(?:at|@|dot|\.) ?[)\]}>]", re.I)
SIGN = re.compile(r" ?[(\[{<] ?(at|@|dot|\.) ?[)\]}>] ?| (at|dot) | ?(@) ?", re.I)


@dataclass
class Rewritten:
    """A text, and where its pieces come from: piece i starts at ``starts[i]`` and was ``source[i]`` to ``ends[i]`` before."""

    text: str
    starts: list[int]
    source: list[int]
    ends: list[int]
    changed: list[bool]

    def origin(self, start: int, end: int) -> tuple[int, int, bool]:
        """Where a stretch of the new text was in the old one, and whether any of it was changed."""
        i, j = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        first = self.source[i] if self.changed[i] else self.source[i] + start - self.starts[i]
        last = self.ends[j] if self.changed[j] else self.source[j] + end - self.starts[j]
        return first, last, any(self.changed[i:j + 1])


def rewrite(text: str, changes: list[tuple[int, int, str]]) -> Rewritten:
    """``text`` with the pieces from start to end replaced, given in order."""
    out, starts, source, ends, changed = [], [], [], [], []
    at = length = 0

    def add(piece: str, start: int, end: int, new: bool) -> None:
        nonlocal length
        if piece:
            out.append(piece)
            starts.append(length)
            source.append(start)
            ends.append(end)
            changed.append(new)
            length += len(piece)

    for start, end, new in changes:
        add(text[at:start], at, start, False)
        add(new, start, end, True)
        at = end
    add(text[at:], at, len(text), False)
    return Rewritten("".join(out), starts, source, ends, changed)


def plain_character(c: str) -> str:
    """The ASCII character that ``c`` looks like; itself if there is none."""
    if c in INVISIBLE:
        return ""
    digit = unicodedata.decimal(c, None)
    return str(digit) if digit is not None else WIDE.get(c) or LOOKALIKES.get(c, c)


#: All characters that stand for another one: those above and the digits of every script.
STAND_INS = {c: plain_character(c) for c in map(chr, range(0x80, 0x1FC00)) if plain_character(c) != c}


def characters(text: str) -> Iterator[tuple[int, int, str]]:
    present = "".join(STAND_INS.keys() & set(text)) if not text.isascii() else ""
    if present:
        for m in re.finditer(f"[{re.escape(present)}]", text):
            yield m.start(), m.end(), STAND_INS[m[0]]


def spelled_digits(text: str) -> Iterator[tuple[int, int, str]]:
    lower = text.lower()
    if len(lower) != len(text):  # a few capitals have two small letters
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    if SPELLED.keys().isdisjoint(LETTERS.findall(lower)):
        return
    for row in DIGIT_ROW.finditer(lower):
        if LETTERS.search(row[0]):
            for m in ROW_PART.finditer(lower, *row.span()):
                yield m.start(), m.end(), SPELLED.get(m[0].rstrip(" ,-"), "")


def disguised_signs(text: str) -> Iterator[tuple[int, int, str]]:
    if " dot " not in text.lower() and not HINT.search(text):
        return
    for address in DISGUISED_ADDRESS.finditer(text):
        for m in SIGN.finditer(text, *address.span()):
            yield m.start(), m.end(), "@" if (m[1] or m[2] or m[3]).lower() in ("at", "@") else "."


def passes_luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def plain_identifiers(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the identifiers as they stand in the text; per kind leftmost ones first, none overlapping."""
    found, done = [], 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            done = m.end()
    for m in IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in m.groups()):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def disguised_identifiers(text: str, plain: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """(kind, start, end) in ``text`` of the identifiers that only its normalised form shows and that no ``plain`` one of the kind touches."""
    steps = []
    for step in (characters, spelled_digits, disguised_signs):
        before = steps[-1].text if steps else text
        if changes := list(step(before)):
            steps.append(rewrite(before, changes))
    if not steps:
        return []
    found = []
    for kind, start, end in plain_identifiers(steps[-1].text):
        disguised = False
        for step in reversed(steps):
            before = end - start
            start, end, new = step.origin(start, end)
            disguised |= new or end - start != before
        if disguised and not any(k == kind and s < end and start < e for k, s, e in plain):
            found.append((kind, start, end))
    return found


def personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` the ``spans`` of personal data in its text.

    A span has its ``kind`` (email, ip, card or phone), its ``start`` and ``end`` in
    code points (end exclusive) and whether it is ``disguised``; spans come by start,
    then in the order of kinds. Cards have 14 to 19 digits that pass the Luhn check,
    phones a plus sign and 10 to 15 digits. ``docs`` needs ``doc_id`` and ``text``; other
    columns are ignored. A null or empty text has no spans; repeated rows are
    reported each.
    """
    ship_package(docs.sparkSession)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]))

    def spans(text: str) -> list[dict]:
        plain = plain_identifiers(text)
        found = [(s, KINDS.index(k), e, False) for k, s, e in plain]
        found += [(s, KINDS.index(k), e, True) for k, s, e in disguised_identifiers(text, plain)]
        return [{"kind": KINDS[k], "start": s, "end": e, "disguised": d} for s, k, e, d in sorted(found)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = pa.array([spans(x) if x else [] for x in part.column("text").to_pylist()], kind)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), found], ["doc_id", "spans"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, f"doc_id {dict(texts.dtypes)['doc_id']}, "
                                 "spans array<struct<kind: string, start: long, end: long, disguised: boolean>>")
