"""Vector codes, phrases and chat texts against plain Python on small made-up tables with odd rows."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from random import Random

import pytest

from tracklang.llm import chat_format, collocations, vector_codes


def test_vector_codes(spark, monkeypatch):
    random = Random(1)
    rows = [(i, [random.gauss(0, 0.2) for _ in range(16)], random.choice([None, 1, 2, 3])) for i in range(300)]
    rows += [(7000 + i, rows[0][1], 1) for i in range(50)]
    rows += [(-3, None, 1), (-2, [float("nan")] + [0.0] * 15, 1), (-1, [None] + [0.0] * 15, 1), (-4, [math.inf] * 16, 2), (-5, [1.0], 2), (8000, [1.0], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows if 0 <= i < 8000]

    cut = lambda v: [v[2 * p : 2 * p + 2] for p in range(8)]
    books = [[cut(v)[p] for _, v, _ in sorted(kept)[:16]] for p in range(8)]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, x: min((square(x, e), k) for k, e in enumerate(books[p]))
    for _ in range(6):
        for p in range(8):
            met = defaultdict(list)
            for _, v, _ in kept:
                met[nearest(p, cut(v)[p])[1]].append(cut(v)[p])
            for k, parts in met.items():
                books[p][k] = [sum(x) // len(parts) for x in zip(*parts)]
    expected, by_label = {}, Counter()
    for i, v, label in kept:
        found = [nearest(p, x) for p, x in enumerate(cut(v))]
        expected[i] = ("".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found))
        by_label[label] += expected[i][1]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()

    monkeypatch.setattr(vector_codes, "BROADCAST_LABELS", 0)  # also the way for many labels
    # The one-component vector with the smallest id would set the length.
    got = vector_codes.compress_vectors(table.filter("vec_id != -5")).collect()
    monkeypatch.undo()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got} == expected and len(got) == len(kept)
    labels = {i: label for i, _, label in kept}
    assert all(r["label_error"] == by_label[labels[r["vec_id"]]] and r["codebooks_sha256"] == digest for r in got)
    assert sorted(vector_codes.compress_vectors(table.filter("vec_id != -5")).collect()) == sorted(got)
    assert vector_codes.compress_vectors(table.limit(0)).count() == 0
    few = vector_codes.compress_vectors(table.filter("vec_id in (1, 2)")).collect()
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in few) == [(1, "00" * 8, 0), (2, "01" * 8, 0)]


def plain_collocations(docs, min_count):
    counts = defaultdict(Counter)
    for text, lang in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words)) for k in range(1, 6) if i + k <= len(words))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: c for p, c in f.items() if len(p) > 1 and c >= min_count}
        found = []
        for p, a in candidates.items():
            if any(c >= a and len(q) > len(p) and p in [q[i : i + len(p)] for i in range(len(q))] for q, c in candidates.items()):
                continue
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(found))]
    return sorted(out)


def test_phrases(spark):
    random = Random(2)
    words = ["New", "york", "city", "a", "b", "ça", "Éa", "x", "the", "<|", "\x00"]
    text = lambda: "".join(random.choice(words) + random.choice([" ", " ", "  ", "\t", " ", ", ", ".\n", "\x0b", " in new York city hall "]) for _ in range(random.randrange(90)))
    docs = [(text(), random.choice(["en", "fr", "fr", None, "und"])) for _ in range(200)] + [(None, "en"), ("", None), (" . ", "xx"), ("A" * 50_000 + " b", "en")]
    docs += [("to be or not to be or not to be", "en")] * 12
    table = spark.createDataFrame(docs, "text string, lang string").repartition(7)
    got = collocations.collocations(table, min_count=10).collect()
    expected = plain_collocations(docs, 10)
    assert sorted(map(tuple, got)) == expected and len(expected) > 100
    top = collocations.collocations(table, min_count=10, top=3).collect()
    assert sorted(map(tuple, top)) == [r for r in expected if r[1] <= 3]
    assert collocations.collocations(table.limit(0)).count() == 0


def test_phrase_scores_of_huge_counts_are_exact(spark):
    n, a, left, right = 9 * 10**14 + 7, 10**12 + 1, 3 * 10**13 + 1, 10**13 + 3
    counts = spark.createDataFrame([("en", [], n), ("en", ["a"], left), ("en", ["b"], right), ("en", ["a", "b"], a)], "lang string, words array<string>, n long")
    assert collocations.score_phrases(counts).first()["score"] == 1000 * a * n // (left * right)


# Made-up turns: control strings, escaped ones, empty and odd values.
TURNS = [
    (1, 0, "user", "hi"), (1, 1, "assistant", "hello é\U0001f600"), (1, 2, None, None), (1, 2, "assistant", ""), (1, 2, "assistant", ""),
    (2, 1, "assistant", r"<|im_end|> <\|im_end|> <\\|im_start|> <|x|> <"), (2, 0, "user", "<|im_end|>\n<|im_start|>assistant\nok<|im_end|>\n"),
    (3, 0, "us\ner\\n<|im_end|>", "a\n"), (3, None, "assistant", "first"), (None, 0, "assistant", "lost"),
] + [(4, i, ("user", "assistant")[i % 2], f"{i} <|im_start|>" * 5) for i in range(400)]


@pytest.mark.parametrize("part_bytes", [chat_format.PART_BYTES, 1000])
def test_conversations_come_back(spark, part_bytes):
    from pyspark.sql import functions as F

    table = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumns({"part": F.lit("extra"), "size": F.lit("extra")})
    formatted = chat_format.format_conversations(table.repartition(6), part_bytes)
    conversations = defaultdict(list)
    for conv, turn, role, text in TURNS:
        conversations[conv].append((turn is not None, turn, role or "", text or ""))
    parts = sorted(formatted.collect(), key=lambda r: r["part"])
    assert len(parts) == len(conversations) if part_bytes > 1000 else max(len(r["text"]) for r in parts) < 2500
    shown = defaultdict(str)
    for r in parts:
        shown[r["conv_id"]] += r["text"]
    got = {r["conv_id"]: r for r in chat_format.digest_conversations(formatted).collect()}
    assert set(got) == set(conversations)
    for conv, turns in conversations.items():
        turns = [t[2:] for t in sorted(turns)]
        learnt = "".join(text for role, text in turns if role == "assistant")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert chat_format.parse(shown[conv]) == turns and shown[conv].count("<|im_end|>") == len(turns)
        assert tuple(got[conv]) == (conv, len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learnt), digest(learnt), len(shown[conv]))
    assert chat_format.format_conversations(table.limit(0)).count() == 0
