"""Encoding texts with a tokenizer file inside Spark tasks, one Arrow batch at a time."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER_FILE = "word_bpe_49k.json"

# Words remembered by one Python worker, and bytes of text encoded at a time; both bound its memory only.
REMEMBERED_WORDS = 800_000
SLICE_BYTES = 4_000_000

Encode = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _plain(texts: pa.Array) -> pa.Array:
    """Texts with the same ids and fewer distinct words: marks stand apart and A-Z are lower-case.

    Texts with special tokens, which are found by their exact spelling, stay.
    """
    apart = pc.replace_substring_regex(pc.replace_substring(texts, "\n", " "), r"([A-Za-z])([.,;:!?])", r"\1 \2")
    return pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(apart))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encode:
    """A function from texts to all their ids in one array and the number of ids of each text.

    For tokenizers that ignore case and white space and never join a letter
    with a mark: each distinct word is encoded once and looked up afterwards.
    Null texts have no ids.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    tokenizer = Tokenizer.from_file(path)
    mark = "\x01"
    mark_id = tokenizer.encode(mark, add_special_tokens=False).ids
    if len(mark_id) != 1:
        raise ValueError(f"{path}: the word separator must be one token")
    known: dict[str, bytes] = {}
    earlier: dict[str, bytes] = {}  # the words before the last clearing; those met again move over

    def learn(words: list[str]) -> None:
        plain = [w for w in words if mark not in w]
        parts = [plain[i : i + 64] for i in range(0, len(plain), 64)]
        joined = [f" {mark} ".join(p) + f" {mark}" for p in parts]
        for part, found in zip(parts, tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(found.ids, dtype="<u4")
            start = 0
            for word, end in zip(part, np.flatnonzero(ids == mark_id[0]).tolist(), strict=True):
                known[word] = ids[start:end].tobytes()
                start = end + 1
        for word in words:
            if mark in word:
                known[word] = np.array(tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        nonlocal known, earlier
        split = pc.split_pattern(_plain(pc.fill_null(texts.cast(pa.large_string()), "")), " ")
        offsets = split.offsets.to_numpy()
        coded = split.values.slice(offsets[0], offsets[-1] - offsets[0]).dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(known) > REMEMBERED_WORDS // 2:
            earlier = known
            known = {}
        new = [w for w in words if w not in known]
        known.update((w, earlier[w]) for w in new if w in earlier)
        learn([w for w in new if w not in earlier])
        ids = [known[w] for w in words]
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        which = coded.indices.to_numpy()
        n_ids = sizes[which]
        ends = np.concatenate(([0], np.cumsum(n_ids)))
        place = np.arange(ends[-1]) + np.repeat(starts[which] - ends[:-1], n_ids)
        bounds = ends[offsets - offsets[0]]
        return np.frombuffer(b"".join(ids), dtype="<u4")[place], np.diff(bounds)

    return encode


def slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about SLICE_BYTES of text, or of one row where a text is longer."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
