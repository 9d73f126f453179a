"""Every corpus operator against a plain version of its rule, on small texts made up for the test.

The documents hold copies, near copies, shared passages, licence names and
benchmark text, and odd rows: null, empty, blank and very long texts, a null
source, and columns named like the operators' own.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gagetrail.llm import (
    decontaminate, fingerprints, html_text, license_scan, line_dedup, mixing, ngram_join, quality_rules, queries, substring_dedup,
    token_files,
)
from gagetrail.llm.components import connected_components, linked_groups
from gagetrail.llm.neighbours import with_next_text
from gagetrail.session import shared_dir

SCHEMA = "doc_id long, text string, source string, slice string, words string, score double, component_id string"
ASCII_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base = [text(rng.randint(20, 90)) for _ in range(12)]
    near = [" ".join(w if i != 7 * k else "Changed" for i, w in enumerate(b.split())) for k, b in enumerate(base[:6])]
    passage = text(30)
    return [*base, *near, base[0], base[0].upper(), f"{text(10)} {passage} {text(9)}", f"{passage}\n{text(5)}", f"x {passage}",
            None, "", " \n\t ", "one", "one", "One two three", "a b c d e f", "a b c d e", text(3000), "der " * 60, "w" * 5000,
            "Under the MIT  License, or Apache-License; not the GNU General Public license. CC BY!", "line one two three four\n" * 4]


@pytest.fixture(scope="module")
def rows():
    return [(3 * i + 1, t, None if i % 7 == 3 else f"s{i % 3}") for i, t in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "x", "x", 0.5, "x") for r in rows], SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))


def test_repeated_passages(docs, nothing, rows):
    width, first = 5, {}
    for i, t, _ in rows:
        w = plain_words(t)
        for k in range(len(w) - width + 1):
            first.setdefault(tuple(w[k:k + width]), i)
    expected = {}
    for i, t, _ in rows:
        w = plain_words(t)
        gone = {k + j for k in range(len(w) - width + 1) if first[tuple(w[k:k + width])] < i for j in range(width)}
        expected[i] = (" ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone))
    got = substring_dedup.remove_repeated_passages(docs, width).collect()
    assert {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in got} == expected
    assert all(sum(s["last"] - s["first"] + 1 for s in r["removed"]) == r["n_removed"] for r in got)
    assert substring_dedup.remove_repeated_passages(nothing).count() == 0


def components(nodes, linked):
    group = {n: n for n in nodes}
    for a in sorted(nodes):
        for b in sorted(nodes):
            if a < b and group[a] != group[b] and linked(a, b):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {n: new if g == old else g for n, g in group.items()}
    return group


def test_near_duplicate_groups(docs, nothing, rows):
    sets = {}
    for i, t, _ in rows:
        w = plain_words((t or "").translate(ASCII_LOWER))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    similar = lambda a, b: 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0
    expected = components(sets, similar)
    got = ngram_join.near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(sets[i]), expected[i]) for i in sets}
    assert ngram_join.near_duplicate_groups(nothing).count() == 0
    with pytest.raises(ValueError):
        ngram_join.near_duplicate_groups(docs, threshold=0.5)


def test_groups_of_shared_buckets_lose_no_link(spark):
    rng = random.Random(11)
    nodes = range(60)
    links = {tuple(sorted(rng.sample(nodes, 2))) for _ in range(35)}
    buckets = [{*link, *rng.sample(nodes, rng.choice([0, 1, 12]))} for link in links]  # every link has a bucket, most buckets have strangers
    known = spark.createDataFrame(sorted(links), "a long, b long")

    def verified(pairs):
        inside = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        return inside.join(known, ["a", "b"], "left_semi")

    rows = spark.createDataFrame([(i, n) for i, b in enumerate(buckets) for n in b], "bucket long, node long")
    got = linked_groups(rows, verified, rows.select("node").distinct(), lambda x, y: F.lit(True)).collect()
    expected = components(nodes, lambda a, b: (a, b) in links or (b, a) in links)
    linked = {n for link in links for n in link}
    assert {r["node"]: r["component"] for r in got} == {n: expected[n] for n in linked}


def test_group_of_differently_edited_copies(spark):
    rng = random.Random(4)
    original = [f"w{i}" for i in range(60)]
    texts = []
    for i in range(70):  # made-up copies, from almost the same to hardly alike
        changed = set(rng.sample(range(60), rng.choice([1, 1, 2, 3, 5])))
        texts.append([f"x{i}-{k}" if k in changed else w for k, w in enumerate(original)])
    sets = [{tuple(t[k:k + 5]) for k in range(56)} for t in texts]
    expected = components(range(70), lambda a, b: 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = ngram_join.near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == expected


@pytest.mark.parametrize("sizes", [range(1, 30), range(90, 110)])
def test_similar_sets_share_an_index_entry(sizes):
    rng = np.random.default_rng(5)
    frequency = rng.integers(0, 9, ngram_join.FREQUENCIES)
    for size in sizes:
        one = rng.integers(0, 2**63, size).astype(np.uint64)
        for common in range(-(-3 * size // 4), size + 1):
            for added in range(0, size):
                if common / (size + added) < 0.75 or added == 0 and common == size:
                    continue
                other = np.append(one[:common], rng.integers(0, 2**63, added).astype(np.uint64))
                own, entry = ngram_join.index_entries(np.append(np.sort(one), np.sort(other)), np.array([0, size, size + len(other)]), 0.75, frequency)
                assert set(entry[own == 0]) & set(entry[own == 1]), (size, common, added)


def test_benchmark_text(spark, docs, nothing, rows):
    items = {"b1": " ".join(alphanumeric(rows[1][1])[3:20]), "b2": "MIT license", "b3": None, "b4": "nowhere to be found", "b5": "  "}
    table = spark.createDataFrame([(k, v, 1) for k, v in items.items()] + [("b2", "MIT license", 2)], "item_id string, text string, spans int")
    found = {r["doc_id"]: r for r in decontaminate.contamination(docs, table, width=6).collect()}
    for i, t, _ in rows:
        w, hit, names = alphanumeric(t), set(), set()
        for name, item in items.items():
            p = alphanumeric(item)
            size = min(6, len(p))
            for k in range(len(p) - size + 1 if size else 0):
                for at in range(len(w) - size + 1):
                    if w[at:at + size] == p[k:k + size]:
                        hit |= set(range(at, at + size))
                        names.add(name)
        r = found[i]
        assert (r["n_words"], r["n_hit"], r["item_ids"]) == (len(w), len(hit), sorted(names))
        assert r["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(w))
    assert decontaminate.contamination(nothing, table).count() == 0
    assert decontaminate.contamination(docs, table.limit(0)).filter("n_hit > 0").count() == 0


def test_rows_with_one_id_stay_apart_in_every_block_of_phrases(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_PHRASES", 1)
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b x y"), (1, ""), (1, "")], "doc_id long, text string").repartitionByRange(2, "text")
    items = spark.createDataFrame([(x, x) for x in ("a b", "c d", "x y", "b x", "q r", "s t")], "item_id string, text string")
    found = decontaminate.contamination(docs, items, width=2).collect()
    assert sorted((r["n_words"], r["item_ids"]) for r in found) == [(0, []), (0, []), (4, ["a b", "b x", "x y"]), (4, ["a b", "c d"])]


def test_proximity_matches(spark):
    docs = spark.createDataFrame([(1, "the quick brown fox"), (2, "the quick very brown fox"), (3, "fox far from all that is quick")], "doc_id long, text string")
    item = spark.createDataFrame([("q", "quick brown fox")], "item_id string, text string")
    found = decontaminate.find_windows(decontaminate.build_index(docs), item, slack=1).collect()
    assert {r["doc_id"]: [s["exact"] for s in r["spans"]] for r in found} == {1: [True], 2: [False], 3: []}


def test_source_mix(docs, nothing, rows):
    mix = mixing.mix_sources(docs).collect()
    size = Counter()
    for i, t, s in rows:
        size[s] += len(plain_words(t))
    taken, targets = Counter(), {}
    for r in mix:
        assert 0 <= r["copies"] <= 3 and r["source_size"] == size[r["source"]]
        taken[r["source"]] += r["copies"] * r["size"]
        targets[r["source"]] = r["target"]
    assert sum(targets.values()) == pytest.approx(sum(size.values()))
    longest = max(r["size"] for r in mix)
    # Weights 5, 2, 1 in the order of names, null last; what a capped source cannot take is shared by the others.
    weights, expected = dict(zip(sorted(size, key=lambda s: (s is None, s or "")), (5, 2, 1, 5))), {}
    while len(expected) < len(size):
        free = {s: w for s, w in weights.items() if s not in expected}
        share = (sum(size.values()) - sum(expected.values())) / sum(free.values())
        full = {s: 3 * size[s] for s, w in free.items() if w * share > 3 * size[s]}
        expected |= full or {s: w * share for s, w in free.items()}
    assert targets == pytest.approx(expected)
    assert all(abs(taken[s] - targets[s]) <= longest for s in size) and all(targets[s] <= 3 * size[s] + 1e-6 for s in size)
    again = {r["doc_id"]: r["copies"] for r in mixing.mix_sources(docs.repartition(5)).collect()}
    assert again == {r["doc_id"]: r["copies"] for r in mix}
    assert mixing.mix_sources(nothing).count() == 0


def test_token_files(spark, docs, nothing, rows):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    direct = Tokenizer.from_file(file)
    path = tempfile.mkdtemp(prefix="tokens-")
    token_files.write_token_files(docs, f"{path}/docs", file, 2)
    found = {r["doc_id"]: r for r in token_files.read_token_files(spark, f"{path}/docs").collect()}
    start = 0
    for i, t, _ in rows:
        ids = direct.encode(t or "", add_special_tokens=False).ids + [2]
        assert (found[i]["start"], list(np.frombuffer(found[i]["ids"], "<u4"))) == (start, ids)
        start += len(ids)
    token_files.write_token_files(nothing, f"{path}/none", file, 2)
    assert token_files.read_token_files(spark, f"{path}/none").count() == 0


@pytest.mark.parametrize("ids", [[], [7], [0] * 600, list(range(1000)), [5] * 255 + [2**32 - 1], [2**32 - 1, 0] * 300])
def test_blocks_round_trip(ids):
    ids = np.array(ids, np.uint32)
    data, starts = token_files.pack_blocks(ids)
    assert list(token_files.unpack_blocks(data, starts)[: len(ids)]) == list(ids)
    if len(starts) > 1:  # any block can be read alone
        assert list(token_files.unpack_blocks(data, starts[1:2])[:10]) == list(ids[256:266])


def test_main_text(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies, as all do, at all times.</div><div id=main><h1>Title &amp; more</h1>
      <p>First <b>bold</b>ly, with commas, and  more.<p>Second&nbsp;one, unclosed. <script>x("</p>")</script>
      <form>Search</form></div><aside>Related</aside><div class=comments><p>Great, thanks, a lot, really.</p></div><footer>End</footer></body></html>"""
    pages = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, None, ""), (4, "u", "<p>a < b</p"), (4, "u", "<nav>x</nav>")], "page_id long, url string, html string")
    found = [(r["page_id"], r["text"]) for r in html_text.extract_pages(pages).collect()]
    assert found[0] == (1, "Title & more First boldly, with commas, and more. Second one, unclosed.")
    assert found[1:3] == [(2, ""), (3, "")] and found[4] == (4, "") and len(found) == 5


ARTICLE = "<p>Some text, long enough, to be read.</p>"


@pytest.mark.parametrize("page, text", [
    (f'<div class="overflow-hidden"><article>{ARTICLE}</article></div>', ""),
    (f'<div class="content has-sidebar"><article>{ARTICLE}</article></div>', ""),
    (f'<div class="widget"><article>{ARTICLE}</article></div><div class="ad">Buy this, and that, today, or tomorrow, or later.</div>', ""),
    (f'<form id="form"><div class="sidebar">{ARTICLE}</div></form>', ""),
    (f'<head><title>T</title><body class="modal">{ARTICLE}', ""),
    (f'<article>{ARTICLE}<section id="related-work"><h2 id="search">Search</h2><p>More.</p></section></article>', " Search More."),
    (f'<article>{ARTICLE}<section id="comments"><p>On <code><i class="token comment"># x</i></code></p></section></article>', " On # x"),
    (f'<article>{ARTICLE}<div class="share">Share</div><div class="x comments"><article>Nice.</article></div></article>', ""),
])
def test_names_of_furniture_on_wrappers_and_sections(page, text):
    assert html_text.main_text(page) == "Some text, long enough, to be read." + text


LONG = "A long paragraph, with commas, and more words, that goes on, and on. " * 12
LINKS = '<div><a href="/">Home</a> <a href="/b">Products</a></div>'


@pytest.mark.parametrize("page, text", [
    (f"<div><h1>Title</h1></div><div><p>{LONG}</p></div><div><ul><li>Short</li></ul></div>", f"Title {LONG}Short"),
    ("".join(f"<div><div><p>{k} {LONG}</p></div></div>" for k in "abc"), f"a {LONG}b {LONG}c {LONG}"),
    (f"{LINKS}Bare <b>tex</b>t<div><p>{LONG}</p></div><i>and</i> more", f"Bare text {LONG}and more"),
    (f"<div>{LINKS}{LINKS}<p>Plain.</p></div><div><p>{LONG}</p>{LINKS}</div>", f"Plain. {LONG}Home Products"),
    (f"<span><div>{LINKS}</div><div>Short</div></span><div><p>{LONG}</p></div>", f"Short {LONG}"),
    (f"<div><h1>Title</h1><p>Slogan</p></div><div><article>{LONG}</article></div><div><article>Short</article></div>", f"Title {LONG}Short"),
])
def test_all_text_outside_the_best_container(page, text):
    assert html_text.main_text(f"<body>{page}<footer>End</footer></body>") == text.strip()


SENTENCE = "A sentence of the text, with commas, and words. "
TAIL = "<div>Signed by the author</div>"


@pytest.mark.parametrize("in_article, outside, whole", [(9, 4, False), (4, 12, True), (12, 6, False), (5, 14, True), (8, 3, False), (3, 9, True), (10, 2, False), (4, 10, True)])
def test_points_decide_between_an_article_element_and_another_container(in_article, outside, whole):
    """Text beside the article element is only short remarks if the element has the most points, and part of the article if not."""
    page = f"<body><article>{f'<p>{SENTENCE}</p>' * in_article}</article><section>{f'<p>{SENTENCE}</p>' * outside}</section>{TAIL}</body>"
    assert html_text.main_text(page).endswith("Signed by the author") == whole


@pytest.mark.parametrize("element", [
    '<svg width="5" />', "<svg/>", "<svg-icon></svg-icon>", "<script-list></script-list>", '<svg aria-label="a > b"/>', "<iframe src=x>",
    "<svg width=5/><text>drawn</text></svg>", "<SVG\n><title>drawn</title></svg >", "<style>p > a {}</style>", "<script>x = '<svg>'</script>",
])
def test_text_after_elements_without_text(element):
    assert html_text.main_text(f"<p>One {element}two</p><p>Three</p><svg><text>drawn</text></svg><p>Four") == "One two Three Four"
    assert html_text.main_text(f"<p>One {element}two<script>cut = off") == "One two"


def test_licenses(docs, nothing, rows):
    found = {r["doc_id"]: r for r in license_scan.license_spans(docs).collect()}
    for i, t, _ in rows:
        w = alphanumeric(t)
        places = sorted((k, label) for name, label in license_scan.NAMES.items() for k in range(len(w)) if w[k:k + len(name.split())] == name.split())
        assert found[i]["n_words"] == len(w)
        assert sorted((s["first"], s["label"]) for s in found[i]["spans"] if s["named"]) == places
    assert license_scan.license_spans(nothing).count() == 0


def test_edited_notice_is_still_found(spark):
    notice = next(iter(license_scan.NOTICES)).replace("free of charge", "wholly free of charge").replace("software", "program")
    docs = spark.createDataFrame([(1, f"intro {notice} outro")], "doc_id long, text string")
    span, = license_scan.license_spans(docs).first()["spans"]
    assert span["label"] == "mit" and 0.6 <= span["share"] < 1


def licenses_of(spark, *texts):
    found = license_scan.license_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [[s["label"] for s in r["spans"]] for r in sorted(found)]


def test_license_words_out_of_order_are_no_license(spark):
    notice = next(iter(license_scan.NOTICES)).split()
    pairs = [" ".join(notice[i:i + 2]) for i in range(len(notice) - 1)]
    assert licenses_of(spark, "of the " * 30, "of this software and " * 50, " x ".join(reversed(pairs)), " ".join(reversed(notice))) == [[]] * 4


def test_full_licenses_with_edits(spark):
    text = license_scan.LICENSE_TEXTS["bsd"].replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "Some Made Up Company of Somewhere Ltd").replace("must", "shall")
    mit = license_scan.LICENSE_TEXTS["mit"]
    found = licenses_of(spark, f"Copyright 2020. {text} End.", f"{mit} {mit}", "nothing")
    assert set(found[0]) == {"bsd"} and found[1].count("mit") == 4 and found[2] == []  # the notice and the full text, each twice


def test_repeated_lines(docs, nothing, rows):
    earlier, expected = [], {}
    for i, t, _ in rows:
        gone = []
        for k, line in enumerate((t or "").lower().split("\n")):
            words = set(line.split())
            if words and any(len(words & e) >= 0.8 * len(words | e) - 1e-9 for e in earlier):
                gone.append(k)
            if words:
                earlier.append(words)
        expected[i] = gone
    assert {r["doc_id"]: r["removed"] for r in line_dedup.repeated_line_numbers(docs).collect()} == expected
    kept = line_dedup.remove_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {
        i: t if not expected[i] else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in expected[i]) for i, t, _ in rows}
    assert line_dedup.repeated_line_numbers(nothing).count() == 0


def test_lines_are_compared_with_little_disk(spark):
    """What is written to find repeated lines stays below half the size of the text."""
    rng = random.Random(5)
    made_up = ["".join(rng.choices("abcdefghij", k=7)) for _ in range(3000)]
    lines = [" ".join(rng.sample(made_up, 30)) for _ in range(6000)]
    lines[4000:4300] = [f"{line} again" for line in lines[:300]]
    docs = spark.createDataFrame([(i, "\n".join(lines[i * 20: i * 20 + 20])) for i in range(300)], "doc_id long, text string")
    folder = Path(shared_dir(spark).removeprefix("file:")) / "gagetrail"
    before = set(folder.glob("line-*"))
    assert line_dedup.repeated_line_numbers(docs).agg({"n_removed": "sum"}).first()[0] == 300
    written = sum(f.stat().st_size for path in set(folder.glob("line-*")) - before for f in path.glob("*.parquet"))
    assert written < sum(map(len, lines)) / 2


def test_fingerprints(docs, nothing, rows):
    found = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprints(docs, ["doc_id"]).collect()}
    text = {i: t for i, t, _ in rows}
    unlike = lambda a, b: ((found[a] ^ found[b]) & (2**64 - 1)).bit_count()
    assert len(found) == len(rows)
    assert all(found[a] == found[b] for a in found for b in found if text[a] == text[b])
    assert all(unlike(1 + 3 * k, 1 + 3 * (12 + k)) < 24 for k in range(6))  # near copies
    spark = docs.sparkSession
    table = spark.createDataFrame([(f,) for f in found.values()] + [(f ^ 5,) for f in found.values()], "fingerprint long")
    values = {r[0] for r in table.collect()}
    expected = components(values, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 3)
    assert {r[0]: r[1] for r in fingerprints.near_fingerprints(table).collect()} == expected
    assert fingerprints.fingerprints(nothing, ["doc_id"]).count() == 0


def test_fingerprint_bits(spark, docs, rows):
    """The signs of the summed votes of all words, one word after the other."""
    terms = sorted({w for _, t, _ in rows for w in alphanumeric((t or "").lower())})
    hashes = dict(spark.createDataFrame([(w,) for w in terms], "w string").select("w", F.xxhash64("w")).collect())
    expected = {}
    for i, t, _ in rows:
        votes = [0] * 64
        for w in alphanumeric((t or "").lower()):
            votes = [v + (len(w) if hashes[w] >> j & 1 else -len(w)) for j, v in enumerate(votes)]
        expected[i] = sum(1 << j for j, v in enumerate(votes) if v > 0)
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in fingerprints.fingerprints(docs, ["doc_id"]).collect()} == expected


def test_near_copies_share_a_class(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(3000)]
    texts = []
    for _ in range(60):  # made-up texts, each with a copy in which one word differs
        words = rng.choices(vocabulary, k=rng.randint(60, 300))
        texts += [" ".join(words), " ".join([*words[:30], "changed", *words[31:]])]
    rows = [(i, i ^ 1, t, texts[i ^ 1]) for i, t in enumerate(texts)]
    given = spark.createDataFrame(rows, "doc_id long, next_id long, text string, edited string")
    found = {r["doc_id"]: r for r in queries.fingerprint_likeness(given).collect()}
    assert len(found) == len(texts) and all(r["near_edited"] == r["near_next"] and r["n_chars"] == len(texts[i]) for i, r in found.items())
    assert all(r["edited_sha256"] == hashlib.sha256(texts[i ^ 1].encode()).hexdigest() for i, r in found.items())
    pairs = [(found[i], found[i + 1]) for i in range(0, 120, 2)]
    bits = [(int(a["fingerprint"], 16) ^ int(b["fingerprint"], 16)).bit_count() for a, b in pairs]
    assert [a["nearest_class"] == b["nearest_class"] for a, b in pairs] == [n <= 4 for n in bits]
    assert sum(n <= 4 for n in bits) >= 50 and len({r["nearest_class"] for r in found.values()}) >= 60


def test_next_document(docs, nothing, rows):
    order = sorted(i for i, _, _ in rows)
    assert {r["doc_id"]: r["next_id"] for r in with_next_text(docs).collect()} == dict(zip(order, [order[-1], *order]))
    assert with_next_text(nothing).count() == 0


def test_components(spark):
    links = spark.createDataFrame([(5, 4), (4, 3), (3, 9), (7, 8), (8, 7), (6, 6), (None, 1)], "a long, b long")
    assert dict(connected_components(links).collect()) == {3: 3, 4: 3, 5: 3, 9: 3, 7: 7, 8: 7}


def test_quality_rules(spark, docs, data_root):
    tables = {n: spark.read.parquet(f"{data_root}/sf0.001/{n}.parquet") for n in ("documents", "labels")}
    found = quality_rules.text_statistics(tables["documents"]).join(tables["labels"].withColumnRenamed("quality", "label"), "doc_id").checkpoint()
    learnt, held = found.filter("doc_id % 3 > 0"), found.filter("doc_id % 3 = 0")
    model = quality_rules.fit_rules(learnt)
    right = held.select((F.when(model.score() >= 0.5, 1).otherwise(0) == F.col("label")).alias("ok")).collect()
    assert sum(r["ok"] for r in right) >= 0.9 * len(right)
    odd = quality_rules.text_statistics(docs).select(model.score().alias("s")).collect()
    assert len(odd) == docs.count() and all(0 <= r["s"] <= 1 for r in odd)
    assert quality_rules.fit_rules(found.limit(0)).weights == {}


def test_encoder_forgets_rare_words_and_keeps_frequent_ones():
    from tokenizers import Tokenizer
    from tokenizers.models import WordLevel
    from tokenizers.pre_tokenizers import WhitespaceSplit

    from gagetrail.llm.token_files import WordEncoder

    tokenizer = Tokenizer(WordLevel({"often": 1, "?": 0}, unk_token="?"))
    tokenizer.pre_tokenizer = WhitespaceSplit()
    encoder = WordEncoder(tokenizer.to_str(), 2)
    for part in range(4):
        ids, lengths = encoder.encode(pa.array(["often " + " ".join(f"w{part}-{i}" for i in range(60_000)), None]))
        assert list(ids[:2]) == [1, 0] and list(lengths) == [60_002, 1]
    assert "often" in encoder.known and len(encoder.known) < 200_000
