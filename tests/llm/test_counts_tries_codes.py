"""Token counts, the trie of conversation openings, and vector codes against brute force.  All inputs are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
import subprocess
import sys
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stardw.llm import jobs, prefixtrie, tokencount, veccodes
from stardw.llm.spread import join_spread

TURNS = "conv_id long, turn int, role string, text string, node string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as source:
        return source.read()


def test_token_counts_equal_the_tokenizers(spark, tokenizer_json, monkeypatch):
    monkeypatch.setattr(tokencount, "PART", 50)
    monkeypatch.setattr(tokencount, "BLOCK", 5000)
    draw = random.Random(3)
    # marks, many kinds of white space, a letter of a recent Unicode version, contractions
    letters = [*"ab 1'sté\n\t  \x1c\x85　x.,!", "<|endoftext|>", "՘", "\U0001f600", "中", "'ll", " \n", "꟎", "   "]
    texts = ["".join(draw.choices(letters, k=draw.randrange(300))) for _ in range(400)] + [None, "", "<|endoftext|>" * 3, "word " * 30_000]
    rows = [(None if i == 7 else i // 2, text, i) for i, text in enumerate(texts)]
    found = tokencount.token_counts(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(3), tokenizer_json)
    plain = Tokenizer.from_str(tokenizer_json)
    expected = [(i, len((x or "").encode()), len(plain.encode(x or "", add_special_tokens=False).ids)) for i, x, _ in rows]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert tokencount.token_counts(spark.createDataFrame([], "doc_id long, text string"), tokenizer_json).count() == 0


def test_a_tasks_tokenizer_starts_no_threads():
    code = """
import os
from stardw.llm import tokencount
path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
with open(path, encoding="utf-8") as source:
    tokenizer = tokencount.task_tokenizer(source.read())
before = len(os.listdir("/proc/self/task"))
tokenizer.encode_batch_fast(["some words"] * 1000, add_special_tokens=False)
print(len(os.listdir("/proc/self/task")) - before)
"""
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"} | {"PYTHONPATH": os.pathsep.join(sys.path)}
    assert subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, check=True).stdout.strip() == "0"


def test_token_report(spark, small):
    found = jobs.document_token_counts(spark, small)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert found.count() == spark.read.parquet(f"{small}/documents.parquet").count()
    assert found.where("over_limit != (n_tokens > 1024)").count() == 0


def openings(rows: list[tuple]) -> list[tuple]:
    """Brute force: (smallest member, depth, parent's, members, children, leaves, saved words) per distinct opening."""
    talks, members = defaultdict(list), defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            talks[conv_id] += [] if role == "none" else [(turn is not None, turn or 0, role or "", text or "")]
    for conv_id, turns in talks.items():
        path = tuple(x[2:] for x in sorted(turns))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    out = []
    for path, inside in members.items():
        below = [x for x in members if x[: len(path)] == path]
        leaves = sum(not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in below) for x in below)
        saved = sum((len(members[x]) - 1) * len(WORD.findall(x[-1][1])) for x in below if x)
        children = sum(len(x) == len(path) + 1 for x in below)
        out.append((min(inside), len(path), min(members[path[:-1]]) if path else None, len(inside), children, leaves, saved))
    return sorted(out, key=str)


@pytest.mark.parametrize("burst", [2, 256])
def test_openings_equal_brute_force(spark, monkeypatch, burst):
    monkeypatch.setattr(prefixtrie, "BURST", burst)
    draw = random.Random(burst)
    rows = [(c, t, draw.choice(["user", None]), draw.choice(["one two", "three", ""]), "x") for c in range(60) for t in range(draw.randrange(1, 7))]
    rows += [(c, t, "user", f"{t} again", None) for c in range(100, 140) for t in range(5)]  # copies
    rows += [(200, t, "user", "long", None) for t in range(300)] + [(201, None, "user", "first", None), (201, 0, "user", "second", None)]
    rows += [(201, 0, "user", "second", None), (202, 0, "none", None, None), (None, 0, "user", "lost", None)]
    nodes, ends = prefixtrie.prefix_trie(spark.createDataFrame(rows, TURNS), F.col("role").isNull() | (F.col("role") != "none"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    assert sorted(map(tuple, nodes.select(columns).collect()), key=str) == openings(rows)
    assert ends.join(nodes.select("node"), "node").count() == len({r[0] for r in rows} - {None})


def test_no_conversations_have_no_openings(spark):
    nodes, ends = prefixtrie.prefix_trie(spark.createDataFrame([], TURNS))
    assert nodes.count() == ends.count() == 0


def nearest_by_rounds(x: np.ndarray, entries: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes, errors, books = [], 0, []
    for part in np.split(x, 4, axis=1):
        book = part[:entries].copy()
        for last in (False, False, False, False, True):
            away = ((part[:, None] - book) ** 2).sum(axis=2)
            code = away.argmin(axis=1)
            for e in range(0 if last else len(book)):
                if (code == e).any():
                    book[e] = part[code == e].sum(axis=0) // (code == e).sum()
        codes.append(code)
        errors = errors + away.min(axis=1)
        books.append(book)
    return np.stack(codes, axis=1), errors, np.stack(books)


def test_vector_codes_equal_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(veccodes, "BLOCK", 300)
    draw = np.random.default_rng(5)
    x = np.concatenate([draw.normal(size=(500, 8)), draw.normal(size=(10, 8))[draw.integers(0, 10, 700)] + 3, np.ones((300, 8))]).astype(np.float32)
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(x)]
    odd = [(-1, None, 1), (-2, [1.0, None], 1), (-3, [math.nan] * 8, 1), (-4, [math.inf] * 8, 1), (None, [0.0] * 8, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, code int").repartition(4)
    found, books = veccodes.vector_codes(table, F.col("code"), entries=40)
    codes, errors, expected = nearest_by_rounds(np.floor(x.astype(float) * 1024).astype(np.int64), 40)
    assert (books == expected).all()
    assert sorted(map(tuple, found.collect())) == [(i, i % 3, codes[i].tolist(), errors[i]) for i in range(len(x))]


def test_vector_codes_of_few_vectors(spark):
    table = spark.createDataFrame([(4, [0.5, 0.25, 1.0], None), (4, [0.5, 0.25, 1.0], None)], "vec_id long, embedding array<float>, label int")
    found, books = veccodes.vector_codes(table, F.col("label"))
    assert [r.error for r in found.collect()] == [0, 0] and books.shape == (4, 2, 1)
    assert veccodes.vector_codes(table.limit(0), F.col("label"))[0].count() == 0
    with pytest.raises(ValueError, match="too large"):
        veccodes.vector_codes(table.select("vec_id", F.array(F.lit(1e30)).alias("embedding")), F.lit(1))


def test_vector_report_adds_errors_by_label(spark, odd):
    found = jobs.compressed_vectors(spark, odd).toPandas()
    labels = spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "label").toPandas()
    sums = found.merge(labels, on="vec_id").groupby("label", dropna=False)
    assert found.code.str.fullmatch("[0-9a-f]{8}").all() and found.codebooks_sha256.nunique() == 1
    assert all(set(part.label_error) == {part.error.sum()} for _, part in sums)


def test_spread_join_matches_null_keys(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "id long, key string")
    table = spark.createDataFrame([("a", 10), (None, 20)], "key string, n int")
    assert sorted((r.id, r.n) for r in join_spread(rows, table, "key", F.col("id")).collect() if r.n) == [(1, 10), (2, 20)]
