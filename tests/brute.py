"""Plain-Python versions of the jobs, row by row, used to check the Spark results exactly.

They follow the rules one value at a time, with plain loops and string
methods, and search for neighbours by brute force.
"""

from __future__ import annotations

import hashlib
import math
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import groupby
from string import ascii_lowercase

from tracklang.functions.fold import fold_table
from tracklang.settings import MISSING_TOKENS

FIELDS = ("artist_name", "release_name", "song_name")
MODEL_FIELDS = ("artist_name", "song_name", "release_name")


# Marks of which a run counts once, and characters that cleaned text doesn't have.
SINGLE_MARKS = ".,/#!$%^&*?;:{}=_`~()+-"
REMOVED = ".,;/0123456789!?¿%@|~'#+:()-"


def fold(s: str) -> str:
    """Accented letters lose their accents; only letters without a plain form are looked up."""
    out = []
    for ch in s:
        plain = unicodedata.normalize("NFD", ch)[0]
        out.append(plain if plain.isascii() else fold_table().get(ch, ""))
    return "".join(out)


def cap_runs(s: str, chars: str, most: int) -> str:
    """Shorten every run of one of ``chars`` to at most ``most``."""
    runs = [(ch, len(list(run))) for ch, run in groupby(s)]
    return "".join(ch * (min(n, most) if ch in chars else n) for ch, n in runs)


def normalize(s: str) -> str:
    s = "".join(" " if space else "".join(part) for space, part in groupby(s, str.isspace))
    s = cap_runs(fold(s).lower(), ascii_lowercase, 2)
    s = cap_runs(cap_runs(s, SINGLE_MARKS, 1), " ", 1)
    return "".join(ch for ch in s if ch not in REMOVED)


def volume(s: str) -> str:
    if s.endswith("vol "):
        return s.replace("vol ", "")
    if s.endswith("vol"):
        return s.replace("vol", "")
    return s


def clean(rows):
    """rows: dicts with row_id, the three fields and language."""
    na = set(MISSING_TOKENS)
    kept = {}
    for r in rows:
        r = dict(r)
        for f in FIELDS:
            if r[f] in na:
                r[f] = None
        key = tuple(r[f] for f in FIELDS) + (r["language"],)
        if key not in kept or r["row_id"] < kept[key]["row_id"]:
            kept[key] = r
    out = []
    for r in kept.values():
        if any(r[f] is None for f in FIELDS):
            continue
        if r["song_name"] in ("Title Error", "TITLE_ERROR") or r["song_name"].startswith("Intro"):
            continue
        n = {f: normalize(r[f]) for f in FIELDS}
        if any(n[f] == "" for f in FIELDS):
            continue
        n["release_name"] = volume(n["release_name"])
        out.append({"row_id": r["row_id"], **n, "language": r["language"], "label": 1 if r["language"].lower() == "spanish" else 0})
    return out


def tokens(s):
    return re.findall(r"(?u)\b\w\w+\b", (s or "").lower())


def split(rows, share=0.33, seed=19):
    ordered = sorted(rows, key=lambda r: hashlib.md5(f"{seed}:{r['row_id']}".encode()).hexdigest())
    k = math.ceil(share * len(rows))
    test = {r["row_id"] for r in ordered[:k]}
    return {r["row_id"]: ("test" if r["row_id"] in test else "train") for r in rows}


def vectors(rows, fields):
    return {r["row_id"]: Counter((f, t) for f in fields for t in tokens(r[f])) for r in rows}


def nb_predict(rows, splits, fields, vocabulary="all"):
    vec = vectors(rows, fields)
    train = [r for r in rows if splits[r["row_id"]] == "train"]
    vocab = set()
    for r in (rows if vocabulary == "all" else train):
        vocab |= set(vec[r["row_id"]])
    n_c = Counter(r["label"] for r in train)
    n_ct = defaultdict(Counter)
    for r in train:
        n_ct[r["label"]].update(vec[r["row_id"]])
    t_c = {c: sum(n_ct[c].values()) for c in (0, 1)}
    V = len(vocab)
    out = {}
    for r in rows:
        if splits[r["row_id"]] != "test":
            continue
        x = {k: v for k, v in vec[r["row_id"]].items() if k in vocab}
        scores = []
        for c in (0, 1):
            s = math.log(n_c[c] / len(train)) + sum(v * math.log((n_ct[c][k] + 1) / (t_c[c] + V)) for k, v in x.items())
            scores.append(s)
        out[r["row_id"]] = (r["label"], 1 if round(scores[1], 9) > round(scores[0], 9) else 0, scores)
    return out


def knn(rows, splits, fields, k=5):
    vec = vectors(rows, fields)
    train = sorted(r["row_id"] for r in rows if splits[r["row_id"]] == "train")
    label = {r["row_id"]: r["label"] for r in rows}
    out = {}
    for r in rows:
        q = r["row_id"]
        if splits[q] != "test":
            continue
        qv = vec[q]
        dists = []
        for t in train:
            tv = vec[t]
            d = sum((qv.get(key, 0) - tv.get(key, 0)) ** 2 for key in set(qv) | set(tv))
            dists.append((d, t))
        dists.sort()
        top = dists[:k]
        votes = sum(label[t] for _, t in top)
        out[q] = (label[q], 1 if votes > len(top) - votes else 0, top)
    return out


def report(pairs):
    """pairs: list of (label, prediction) -> {class: (precision, recall, f1, support)}."""
    labels = sorted({x for p in pairs for x in p})
    res = {}
    for c in labels:
        tp = sum(1 for l, p in pairs if l == c and p == c)
        pred = sum(1 for _, p in pairs if p == c)
        sup = sum(1 for l, _ in pairs if l == c)
        prec = tp / pred if pred else 0.0
        rec = tp / sup if sup else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        res[str(c)] = (prec, rec, f1, sup)
    n = len(pairs)
    acc = sum(1 for l, p in pairs if l == p) / n if n else 0.0
    res["accuracy"] = (acc, acc, acc, n)
    cls = [res[str(c)] for c in labels]
    res["macro avg"] = tuple(sum(x[i] for x in cls) / len(cls) for i in range(3)) + (n,)
    res["weighted avg"] = tuple(sum(x[i] * x[3] for x in cls) / n for i in range(3)) + (n,)
    return res
