"""Personal data against plain patterns, and disguises. All names, addresses and numbers are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from gagetrail.llm import personal_data as private

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    fits = {"email": lambda m: True, "ip": lambda m: all(int(x) <= 255 for x in m.split(".")),
            "card": lambda m: 14 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d),
            "phone": lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15}
    return sorted((k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if fits[k](m[0]))


def test_plain_identifiers():
    rng = random.Random(4)
    parts = ["4111 1111 1111 1111", "a.b@c-d.org", "192.168.0.255", "+49 (170) 123-45 67", "1.2.3.4.5.6.7.8", "@", ".", "-", " ", "é", "300.1.1.1", "_x", "0001", "+", "(", "a@b@c.d"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        assert sorted(private.plain_identifiers(text)) == plain(text), text
    assert private.plain_identifiers("1" * 200_000 + "a" * 200_000) == []


@pytest.mark.parametrize("kind, text", [
    ("email", "jane.doe (at) example (dot) com"), ("email", "jane at example dot com"), ("email", "jane [at] mail.example.org"),
    ("email", "jаne@exаmple.com"), ("email", "jane@exa​mple.com"), ("email", "ｊａｎｅ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
    ("phone", "plus four nine one seven zero one two three four five six"), ("phone", "+49 170 １２３４５６７"), ("phone", "+٤٩ ١٧٠ ١٢٣٤٥٦٧"),
    ("card", "four one one one - one one one one one one one one one one one one".replace(" - ", "-")), ("ip", "192．168．0．1"),
])
def test_disguised_identifiers_have_their_source_places(spark, kind, text):
    whole = f"İ Write to: {text}, \U0001f600 bye"
    docs = spark.createDataFrame([(1, whole)], "doc_id long, text string")
    span, = private.personal_data(docs).first()["spans"]
    assert (span["kind"], whole[span["start"]:span["end"]], span["disguised"]) == (kind, text, True)


@pytest.mark.parametrize("text", [
    "Meet me at example.com today.", "One two three, four.", "The dot at the end. One at a time", "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6", "Élan à 5 (at) home", "(.) <at>", ""])
def test_ordinary_texts_have_none(text):
    assert private.disguised_identifiers(text, private.plain_identifiers(text)) == []


def test_rows(spark):
    schema = "doc_id string, text string, spans int"
    rows = [("a", "x@y.zz +49 170 1234567", 1), ("a", None, 1), (None, "", 1), ("a", "x@y.zz +49 170 1234567", 1)]
    found = [[(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in private.personal_data(spark.createDataFrame(rows, schema)).collect()]
    assert sorted(found) == [[], [], [("email", 0, 6), ("phone", 7, 22)], [("email", 0, 6), ("phone", 7, 22)]]
    assert private.personal_data(spark.createDataFrame([], schema)).count() == 0
