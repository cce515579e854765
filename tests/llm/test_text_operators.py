"""Text operators against plain Python on small made-up tables with nulls, repeats and empty texts."""

import base64
import hashlib
import re
import zlib
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from tracklang.llm import exact_dedup, licences, line_dedup, mixing, near_dedup, packing, quality, token_counts, tokens, url_filter, warc

WORD = r"[^\x20\x09-\x0D]+"
LONG = " ".join(f"word{i}" for i in range(120))
# Made up for these tests; row, first and text_sha256 are extra columns that operators use as names themselves.
ROWS = [
    (1, LONG, "a"), (2, LONG.replace("word7 ", "other "), "a"), (3, LONG.replace(" ", "  "), "b"), (4, "", None), (5, None, "b"),
    (6, "Intro.\n" + LONG + "\nEnd.", "c"), (7, "the MIT\nReleased under the MIT Licence!", "a"), (8, "x", "a"), (8, "x", "a"),
    (None, "x y z", "b"), (9, "a b " * 3000, "b"), (10, " \n\t", "a"),
]
SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    from pyspark.sql import functions as F

    return spark.createDataFrame(ROWS, SCHEMA).withColumns({c: F.lit("extra") for c in ("row", "first", "text_sha256", "size")})


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_exact_duplicates(docs, empty):
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    got = exact_dedup.duplicate_groups(docs).collect()
    groups = {}
    for i, t, _ in ROWS:
        groups.setdefault(norm(t), []).append(i)
    digest = {hashlib.sha256(k.encode()).hexdigest(): v for k, v in groups.items()}
    assert len(got) == len(ROWS) and sum(r["kept"] for r in got) == len(groups)
    for r in got:
        members = digest[r["text_sha256"]]
        assert r["group_size"] == len(members) and r["keep_id"] == min((m for m in members if m is not None), default=None)
    assert exact_dedup.duplicate_groups(empty).count() == 0


def test_quality_measures(docs, empty):
    got = {r["doc_id"]: r for r in quality.score_documents(docs).collect()}
    for i, t, _ in ROWS:
        words = re.findall(WORD, t or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(words) < 1000 else set(range(len(words)))
        assert (got[i]["n_words"], got[i]["n_repeat_words"], got[i]["word_chars"]) == (len(words), len(covered), sum(map(len, words)))
    assert quality.keep_good(docs).columns == docs.columns and quality.keep_good(empty).count() == 0


def test_repeated_lines_count_by_their_text(spark):
    """A long text between two equal short lines stays; a text that is mostly one repeated line goes."""
    prose = " ".join(f"the word{i} of text{i}" for i in range(40))
    texts = [f"Read more\n{prose}\nRead more", "\n".join([prose, prose, "one", "two", "three", "four"])]
    got = quality.score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [r["failed"] for r in got] == [[], ["duplicate_lines"]] and got[0]["kept"]
    assert [r["dup_line_chars"] for r in got] == [len("Read more"), len(prose)]


def test_prose_in_a_language_without_stop_words(spark):
    """Made-up Polish prose stays when it says so; without stop words, a text that claims to be English goes."""
    text = " ".join(f"kot{i} śpi{i} pod stołem{i}" for i in range(20))
    rows = spark.createDataFrame([(1, text, "pl"), (2, text, "en"), (3, text, None)], "doc_id int, text string, lang string")
    assert [r["doc_id"] for r in quality.keep_good(rows).collect()] == [1]


def test_mix_meets_targets(docs, empty):
    rows = mixing.mix_documents(docs).collect()
    total = sum(len(re.findall(WORD, t or "")) for _, t, _ in ROWS)
    by_source = {}
    for r in rows:
        s = by_source.setdefault(r["source"], [0, r["target"], r["source_size"]])
        s[0] += r["taken"]
        assert r["taken"] <= 3 * r["size"]
    assert all(abs(taken - target) <= 0.5 and target <= 3 * size for taken, target, size in by_source.values())
    assert sum(s[1] for s in by_source.values()) == pytest.approx(total)
    assert mixing.mixed_texts(docs).columns == docs.columns and mixing.mixed_texts(empty).count() == 0


def test_packing_holds_every_token_once(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokens.tokenizer_path())
    pieces = packing.pack_documents(docs).collect()
    sequences = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for s in sequences.values():
        end = 0
        for offset, length in sorted(s):
            assert offset == end
            end += length
        assert end == 4096 or end & (end - 1) == 0
    for i, t, _ in ROWS:
        if i in (8, None):
            continue
        ids, at = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], 0
        for p in sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"]):
            part = b"".join(x.to_bytes(4, "little") for x in ids[at : at + p["length"]])
            assert p["start"] == at and p["ids_crc32"] == zlib.crc32(part) and p["doc_tokens"] == len(ids)
            at += p["length"]
        assert at == len(ids)
    assert packing.pack_documents(empty).count() == 0


def test_token_limits(docs, empty):
    lengths = [len(x) for x in (tokens.encoder(tokens.tokenizer_path())(pa.array([t]))[0] for _, t, _ in ROWS if t is not None)] + [0]
    for r in token_counts.context_limits(token_counts.length_histogram(docs)).collect():
        assert r["kept_tokens"] == sum(min(x, r["context_limit"]) for x in lengths) and r["n_longer"] == sum(x > r["context_limit"] for x in lengths)
    assert token_counts.context_limits(token_counts.length_histogram(empty)).count() == 0


def test_repeated_passages_go(docs, empty):
    got = {r["doc_id"]: r["text"] for r in line_dedup.clean_documents(docs).collect()}
    assert got[1] == LONG and got[6] == "Intro.\nEnd." and got[5] is None and got[9] == "a b " * 3000
    assert line_dedup.drop_repeated_lines(docs).columns == docs.columns and line_dedup.clean_documents(empty).count() == 0


def test_repeated_passages_go_to_their_last_line(spark):
    """Lines of all lengths, copied in pieces: a line goes if any run of 50 words around it occurs earlier."""
    line = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    copied = "\n".join([line("a", 10), line("b", 22), line("c", 93), line("d", 3)])
    random = Random(3)
    stock = [line(f"s{i}x", n) for i, n in enumerate((0, 1, 3, 8, 20, 30, 45, 60))]
    texts = [copied, copied, *("\n".join(random.choice(stock) for _ in range(random.randrange(1, 9))) for _ in range(60))]
    split = [t.split("\n") for t in texts]
    seen, expected = set(), []
    for lines in split:
        gone = set()
        for a in range(len(lines)):
            runs = [tuple(lines[a:b]) for b in range(a + 1, len(lines) + 1)]
            gone |= {a + i for r in runs if r in seen and sum(len(x.split()) for x in r) >= 50 for i in range(len(r))}
            seen.update(runs)
        expected.append("\n".join(x for i, x in enumerate(lines) if i not in gone))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.clean_documents(rows).collect()}
    assert got[1] == "" and [got[i] for i in range(len(texts))] == expected


def test_near_duplicates(docs, empty):
    sets = []
    for _, t, _ in ROWS:
        w = re.findall(WORD, (t or "").lower())
        sets.append({tuple(w[k : k + 2]) for k in range(len(w) - 1)} or ({tuple(w)} if w else set()))
    linked = {(ROWS[a][0], ROWS[b][0]) for a, b in combinations(range(len(ROWS)), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0}
    got = near_dedup.near_duplicates(docs, n_words=2).collect()
    component = {r["doc_id"]: r["component_id"] for r in got}
    assert len(got) == len(ROWS) and all(component[a] == component[b] for a, b in linked)
    assert component[2] == 1 and component[5] == 5 and component[4] == 4
    assert near_dedup.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("block_weight", [2048, 24])
def test_many_near_misses_of_one_text(spark, monkeypatch, block_weight):
    """Copies with ever more words changed: some similar to each other, many only nearly so."""
    monkeypatch.setattr(near_dedup, "BLOCK_WEIGHT", block_weight)
    random, texts = Random(5), []
    for i in range(160):
        words = LONG.split()
        for k in random.sample(range(len(words)), i // 10):
            words[k] = f"new{random.randrange(10**9)}"
        texts.append(words)
    sets = [set(zip(w, w[1:])) for w in texts]
    smallest = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and smallest[a] != smallest[b]:
            low, high = sorted((smallest[a], smallest[b]))
            smallest = [low if s == high else s for s in smallest]
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(rows, n_words=2).collect()}
    assert len(set(smallest)) > 20 and [got[i] for i in range(len(texts))] == smallest


def test_licences(docs, empty):
    assert [(r["doc_id"], r["line_no"], r["licence"]) for r in licences.find_licences(docs).collect()] == [(7, 2, "MIT")]
    assert licences.find_licences(empty).count() == 0


def test_licences_are_found_as_people_paste_them(spark):
    """The notice in the same paragraph, without a year, with several (made-up) holders, or missing."""
    from tracklang.llm.licence_texts import FULL_TEXTS

    notices = ["Copyright (c) 2020 Jane Doe ", "Copyright Jane Doe\n\n", "Copyright (c) 2019-2021 A. Smith, Copyright 2022 Example Ltd. All rights reserved. ", "© Jane\n© John\n", ""]
    texts = [head + notice + FULL_TEXTS[name][0].replace("\n", " ") for name in ("MIT", "ISC") for notice in notices for head in ("", f"{name} License ")]
    texts.append("Copyright Jane Doe. Permission is hereby granted to nobody.")
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).filter("line_no is null").collect()
    assert sorted((r["doc_id"], r["licence"]) for r in found) == [(i, "MIT" if i < 10 else "ISC") for i in range(20)]


def test_long_licences_are_known_as_whole_texts(spark):
    from importlib.resources import files

    names = ["Apache-2.0", "CC-BY-SA-4.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    texts = [files("tracklang.llm").joinpath("licence_files", f"{n}.txt").read_text("utf-8") for n in names]
    # Without the advice on how to apply it, with other links, and with one word changed.
    gpl = texts[names.index("GPL-3.0")]
    texts += [gpl.split("How to Apply These Terms")[0], gpl.replace("https://", "http://"), gpl.replace("copyleft", "copyright", 1)]
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).filter("line_no is null").collect()
    assert sorted((r["doc_id"], r["licence"]) for r in found) == list(enumerate([*names, "GPL-3.0", "GPL-3.0"]))


def test_url_rules(spark):
    urls = ["http://A.Example.org/x", "http://example.org/es/1", "http://b.com/de/", "http://bad.net/1", "http://good.net", None, "none"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/de/", "block")]
    got = url_filter.filter_urls(pages, rules, spark.createDataFrame([("bad.net",)], "key string")).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in got] == [("org/", "allow"), ("example.org/es/", "block"), ("com/de/", "block"), (None, "block"), (None, "allow"), (None, "allow"), (None, "allow")]


def test_block_list_from_a_file(spark, tmp_path):
    from tracklang.llm import queries

    pages = [(1, "http://www.new-spam.test/a"), (2, "http://fine.test/"), (3, "http://spam-farm.example.net/")]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    (tmp_path / "blocked.txt").write_text("new-spam.test\n\n")
    got = queries.url_verdicts(spark, str(tmp_path), str(tmp_path / "blocked.txt")).orderBy("page_id").collect()
    assert [r["verdict"] for r in got] == ["block", "allow", "allow"]


def test_archive_round_trip_with_records_inside_payloads(spark):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
    html = ["<p>é</p>", inner, "x" + inner + "y", None, inner, "WARC/1.1\r\n" * 3]
    pages = spark.createDataFrame([(i, "http://a", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    got = {r["page_id"]: r for r in warc.archive_pages(pages, "2026-01-01T00:00:00Z").collect()}
    assert len(got) == len(html) and got[1]["refers_to"] == 4
    for i, h in enumerate(html):
        raw = (h or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())


def test_archive_keeps_pages_with_odd_urls_and_repeats(spark):
    """Made-up URLs with line ends of all kinds and text that looks like headers."""
    odd = ["http://a/\u2028Content-Length: 5", "http://a/\x85WARC-Type: revisit", "http://a/\r\nContent-Length: 1\r\n\r\n", "\u2029", None, "", "WARC/1.1\r\n"]
    rows = [(i, url, "<p>one</p>" if i % 2 else f"<p>{i}</p>\r\n\r\n", "x") for i, url in enumerate(odd)] + [(None, "http://b", "<p>none</p>", "x"), (2, odd[2], "<p>again</p>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    got = warc.archive_pages(pages, "2026-01-01T00:00:00Z").collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    expected = []
    for i, _, html, _ in rows:
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        revisit = html == "<p>one</p>" and i != 5
        expected.append((i, digest, len(html), "revisit" if revisit else "response", 5 if revisit else None))
    found = [(r["page_id"], r["payload_digest"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in got]
    assert sorted(found, key=key) == sorted(expected, key=key)
    assert warc.archive_pages(pages.limit(0), "2026-01-01T00:00:00Z").count() == 0
