"""Text operations against brute force, round trips and odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from stardw.llm import decontamination, licenses, mixing, neardup, quality, sharding, simple8b, tokens, topk, toxicity, warc
from stardw.llm.components import components
from stardw.llm.storage import new_folder

DOCS = "doc_id long, text string, source string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(seed: int, n: int) -> list[str]:
    chosen = random.Random(seed)
    return ["".join(chosen.choice("abcdefghij") for _ in range(5)) for _ in range(n)]


def edited(text: list[str], at: list[int]) -> str:
    return " ".join("other" if i in at else w for i, w in enumerate(text))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and blank texts, repeated rows, a repeated id, and a very long text."""
    rows = [(1, None, "a"), (2, "", "a"), (3, " \n", None), (4, "one two", "b"), (4, "one two", "b"), (5, "one two", "b")]
    rows += [(None, "one two", "b"), (6, " ".join(words(1, 60_000)), "c"), (7, "é ß ünïcode İ ΣΑΣ", None)]
    return spark.createDataFrame(rows, DOCS).cache()


def test_components_follow_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (2, 1)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 140)}


def test_near_duplicates_equal_all_pairs(spark):
    base = words(2, 80)
    texts = [edited(base, random.Random(k).sample(range(80), k % 9)) for k in range(90)]
    texts += [" ".join(words(k, 30)) for k in range(100, 110)] + ["a b", "a b", "A B", "", None]
    found = neardup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=3, similarity=0.85)
    sets = []
    for text in texts:
        w = WORD.findall((text or "").lower())
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:  # propagate until stable
        for i, x in enumerate(sets):
            for j, y in enumerate(sets[:i]):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    root[i] = root[j] = min(root[i], root[j])
    rows = {r.id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()}
    assert rows == {i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}


def test_near_duplicates_of_odd_rows(odd_docs):
    rows = sorted(map(tuple, neardup.near_duplicates(odd_docs).where("id IS NULL OR id < 6").collect()), key=str)
    assert rows == sorted(
        [(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 1, 4, True), (4, 1, 4, True), (5, 1, 4, False), (None, 1, None, True)], key=str
    )


def test_mixture_comes_near_its_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i * 7 % 50)), s) for i, s in enumerate(["x", "y", None, "z"] * 300)]
    found = mixing.mixture(spark.createDataFrame(rows, DOCS)).select("doc.source", "size", "source_size", "target", "copies").toPandas()
    for _, part in found.groupby("source", dropna=False):
        taken, target = (part["copies"] * part["size"]).sum(), part.target.iloc[0]
        assert abs(taken - target) < 0.02 * target and part["copies"].max() <= 3
    assert found.drop_duplicates("source").target.sum() == pytest.approx(found["size"].sum())


def test_mixture_caps_small_sources(spark):
    sizes = [("a", 10), ("b", 1000), ("c", 90)]
    found = mixing._targets(spark.createDataFrame(sizes, "source string, source_size long"), (5, 2, 1), 3)
    assert {r.source: round(r.target, 6) for r in found.collect()} == {"a": 30.0, "b": 800.0, "c": 270.0}


def test_shards_fit_their_limit_even_for_one_key(spark):
    frame = spark.createDataFrame([(1 if i % 2 else i, "x" * (i % 90), i) for i in range(2000)], "key long, text string, shard int")
    rows = sharding.assign_shards(frame, ["key"], F.octet_length("text"), 3000).collect()
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.shard] += r.n_bytes
    assert len(rows) == 2000 and max(sizes.values()) <= 3000
    names = sorted(sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:], strict=False))
    assert sharding.assign_shards(frame.limit(0), ["key"], F.octet_length("text"), 10).count() == 0


@pytest.mark.parametrize("high", [2, 50_000, 2**59, 2**63])
def test_packed_values_round_trip(high):
    values = np.random.default_rng(high % 97).integers(0, high, 5000, dtype=np.uint64)
    values[100:400] = 1
    for part in (values, values[:1], values[:0]):
        assert (simple8b.unpack(*simple8b.pack(part), len(part)) == part).all()


def test_token_files_hold_the_tokenizers_ids(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, at = Tokenizer.from_file(path), 0
    marks = "BELGESİ. belgesİ, \u091c\u095c, \u091c\u0921\u093c! x². Ⅷ; ÉTÉ?"  # some end in a combining mark before punctuation
    docs = odd_docs.union(spark.createDataFrame([(8, marks, "d"), (9, "after", "d")], DOCS))
    found = sorted(tokens.tokenized(docs, path).collect(), key=lambda r: r.start)
    texts = defaultdict(list)
    for r in docs.collect():
        texts[r.doc_id].append(r.text or "")
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in docs.collect()), key=lambda i: -1 if i is None else i)
    for r in found:
        ids = np.array([*plain.encode(texts[r.doc_id].pop(), add_special_tokens=False).ids, 1], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_known_words_are_not_tokenised_again(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as source:
        encode = tokens.WordTokenizer(source.read())
    encode(pa.array(["summer house"]), 1)
    plain, asked = encode.tokenizer, []
    model = SimpleNamespace(tokenize=lambda word: asked.append(word) or plain.model.tokenize(word))
    monkeypatch.setattr(encode, "tokenizer", SimpleNamespace(model=model, encode_batch_fast=plain.encode_batch_fast))
    monkeypatch.setattr(encode, "_encode", lambda texts, encoded=encode._encode: asked.extend(texts) or encoded(texts))
    ids, counts = encode(pa.array(["Summer, HOUSE", None, "summer\x1chouse"]), 1)
    assert asked == [",", "summer\x1chouse"]
    expected = [[*plain.encode(text, add_special_tokens=False).ids, 1] for text in ("Summer, HOUSE", "", "summer\x1chouse")]
    assert ids.tolist() == sum(expected, []) and counts.tolist() == [len(x) for x in expected]


def test_archived_pages_round_trip(spark):
    pages = [(3, "http://a/ü\r\nX: y", "same"), (1, None, "same"), (2, "u", None), (5, "u", ""), (4, "u", "é" * 700_000), (None, "u", "same")]
    folder = new_folder(spark, "archives")
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_archives(index, folder).collect()}
    assert found == {
        1: (4, "response", None), 3: (4, "revisit", 1), None: (4, "revisit", 1),
        2: (0, "response", None), 5: (0, "revisit", 2), 4: (1_400_000, "response", None),
    }
    place = index.where("page_id = 4").first()
    head, block = warc.read_record(folder, place.file, place.frame, place.frame_offset)
    assert block.endswith(("é" * 700_000).encode()) and head["WARC-Type"] == "response"
    assert hashlib.sha1(block.partition(b"\r\n\r\n")[2]).hexdigest() == hashlib.sha1(("é" * 700_000).encode()).hexdigest()


def test_leaks_are_found_within_the_error_budget(spark):
    item = words(5, 40)
    around = " ".join(words(6, 50))
    near, far = edited(item, [10, 30]), edited(item, list(range(0, 40, 4)))
    docs = [(1, f"{around} {' '.join(item).upper()}! {around}"), (2, f"{around}\n{near}, {around}"), (3, f"{far} {around}"), (4, None), (5, "")]
    docs = spark.createDataFrame([(*d, "kept") for d in docs], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(9, " ".join(item)), (8, None), (7, " ")], "item_id long, text string")
    assert {(r.doc_id, r.item_id): r.edits > 0 for r in decontamination.leaks(docs, items).collect()} == {(1, 9): False, (2, 9): True}
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs, items).collect()) == [3, 4, 5]
    assert decontamination.leaks(docs, items.limit(0)).count() == 0


def test_fewest_edits_equal_the_full_table():
    chosen = random.Random(4)
    for _ in range(100):
        item, text = ("".join(chosen.choice("ab ") for _ in range(chosen.randint(1, n))) for n in (70, 90))
        row = [0] * (len(text) + 1)
        for i, x in enumerate(item, 1):
            new = [i]
            for j, y in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        bits = defaultdict(int)
        for i, c in enumerate(item):
            bits[c] |= 1 << i
        assert decontamination.least_edits(bits, len(item), text)[0] == min(row)


def test_top_k_equals_brute_force(spark):
    vectors = np.random.default_rng(3).normal(size=(300, 8)).round(1).astype(np.float32)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(300, None), (350, [1.0, None]), (301, [float("nan")] * 8), (302, [float("inf")] * 8)]
    found = topk.top_k(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0)
    whole = np.floor(256 * vectors.astype(float)).astype(int)
    expected = set()
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_top_k_merges_repeated_query_rows(spark):
    chosen = np.random.default_rng(5).integers(-9, 10, size=(200, 4))
    chosen[1], chosen[10] = chosen[0], chosen[9]  # delivered twice
    ids = [0] * 9 + [50, 50] + list(range(51, 240))
    rows = [(i, [float(x) for x in v]) for i, v in zip(ids, chosen, strict=True)]
    found = topk.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0, scale=1)
    expected = set()
    for q in (0, 50, 100, 150, 200):
        asked = [v for i, v in zip(ids, chosen, strict=True) if i == q]
        best = sorted((-max(int(v @ a) for a in asked), i) for i, v in zip(ids, chosen, strict=True) if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_license_notices(spark):
    texts = [
        "All rights reserved. Released under the MIT License.",
        "mit uns; CC-BY 4.0, cc by",
        "SPDX-License-Identifier: Apache-2.0",
        "GNU General Public License, version 3",
        None,
        "",
    ]
    frame = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, words int")
    found = licenses.license_scan(frame).select("doc.doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "detections.label")
    assert [tuple(r) for r in found.orderBy("doc_id").collect()] == [
        (0, 8, 1, 0, 0, ["reserved"], ["mit"]),
        (1, 8, 2, 2, 6, ["cc-by"], ["cc-by-4.0", "cc-by"]),
        (2, 6, 0, None, None, [], ["apache-2.0"]),
        (3, 6, 1, 1, 1, ["gpl"], ["gpl-3"]),
        (4, 0, 0, None, None, [], []),
        (5, 0, 0, None, None, [], []),
    ]


def test_licenses_are_known_by_their_texts_tags_and_joined_names(spark):
    texts = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy": ["mit"],
        "# Redistribution and use in source and binary forms, with or\n# without modification, are permitted": ["bsd"],
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that": ["isc"],
        "GPLv3 or LGPLv2.1": ["gpl-3", "lgpl-2.1"],
        "the GNU Library General Public License": ["lgpl"],
        "GNU General Public License as published by the Free Software Foundation; either version 2 of the License": ["gpl-2"],
        "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
        "SPDX-License-Identifier: (MIT OR Apache-2.0)": ["mit", "apache-2.0"],
        "SPDX-License-Identifier: MIT\nCopyright 2020 Some and Intel": ["mit"],
    } | {f"SPDX-License-Identifier: {x}": [x.lower()] for x in ("MPL-2.0", "EPL-2.0", "BSL-1.0", "Zlib")}
    found = licenses.license_scan(spark.createDataFrame([(t,) for t in texts], "text string")).select("doc.text", "detections.label")
    assert {r.text: r.label for r in found.collect()} == texts


def test_toxic_texts_are_told_on_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("id").cast("string")) % 3 == 1
    found = toxicity.toxicity(docs, labels, ~held_out).withColumnRenamed("doc_id", "id").where(held_out)
    named = found.join(labels, F.col("id") == F.col("doc_id")).drop("doc_id")
    rows = named.join(docs, F.col("id") == F.col("doc_id")).select("score", "toxic", "lang").toPandas()
    told, toxic = rows.score >= 0.7, rows.toxic == 1
    assert (toxic & told).sum() >= 0.85 * toxic.sum()
    assert (~toxic & told).sum() < 0.005 * (~toxic).sum()
    assert set(rows.lang[toxic & told]) == set(rows.lang[toxic])


def test_word_evidence_is_the_difference_of_discounted_models(spark):
    # Words and counts are made up for the test: (texts labelled toxic, ordinary texts).
    words = {"blurk": (6, 0), "blurky": (3, 0), "bland": (1, 9), "oak": (2, 30), "rare": (1, 0)}
    toxic, plain, both = Counter(), Counter(), Counter()
    for word, (t, p) in words.items():
        for end in range(1, len(word) + 2):
            for table, n in ((toxic, t), (plain, p), (both, t + p)):
                table[f"{word}$"[:end]] += n

    def chance(table: Counter, start: str) -> float:
        share = {x: both[x] for x in both if len(x) == len(start) and x[:-1] == start[:-1]}
        total = sum(table[x] for x in share)
        spread = sum(min(table[x], toxicity.DISCOUNT) for x in share) / total if total else 1
        rare = both[start] <= toxicity.DISCOUNT  # all that is left is spread by the same counts
        kept = 0 if rare or not total else max(table[start] - toxicity.DISCOUNT, 0) / total
        return kept + spread * (1 if rare else both[start] / sum(share.values()))

    def evidence(word: str) -> float:
        return sum(math.log(chance(toxic, f"{word}$"[:end]) / chance(plain, f"{word}$"[:end])) for end in range(1, len(word) + 2))

    counts = spark.createDataFrame([(w, t, p, 0, 0) for w, (t, p) in words.items()], "word string, a long, b long, c long, d long")
    rows = counts.mapInArrow(toxicity._count_beginnings, "beginning long, context long, a long, b long, c long, d long")
    table = rows.groupBy("beginning").agg(F.min("context").alias("context"), F.sum("a").alias("a"), F.sum("b").alias("b"))
    model = toxicity._word_model(table, F.col("a"), F.col("b"))
    for word in ("blurk", "blurky", "bland", "oak"):
        assert model(word) == pytest.approx(evidence(word) / math.log(11), abs=1e-4)
    assert model("blurkish") > 0 > model("oak") and model("") == model(None) == 0


def test_toxicity_of_odd_rows(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    scores = [r.score for r in toxicity.toxicity(odd_docs, none, F.lit(True)).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= x < 0.7 for x in scores)


def test_resampling_drops_junk_and_keeps_good_texts(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    kept = {r.doc_id for r in quality.Resampling(docs, labels).keep(docs).select("doc_id").collect()}
    rows = labels.toPandas().dropna()
    assert (rows.doc_id.isin(kept) == (rows.quality == 1)).mean() > 0.98


def test_resampling_without_labels_keeps_all(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.Resampling(odd_docs, none).keep(odd_docs).count() == odd_docs.count()


def test_pipeline_stages_keep_the_columns_of_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.dtypes == first.dtypes
    assert docs.count() > 0


def test_crossing_detections_are_settled_before_inner_ones_go(spark):
    def hits(*spans):
        return [(a, b, p, label, 1.0) for a, b, p, label in spans]

    rows = [
        (hits((0, 10, 1, "a"), (2, 4, 2, "b"), (8, 12, 3, "c")),),  # c removes a, so b is inside nothing
        (hits((0, 4, 2, "a"), (3, 8, 3, "b"), (7, 9, 4, "c")),),
        (hits((0, 9, 1, "a"), (2, 4, 5, "b")),),
        ([],),
    ]
    found = spark.createDataFrame(rows, f"hits {licenses.HITS.replace(':', ' : ')}").select(licenses._resolved(F.col("hits")).alias("kept"))
    assert [[h.label for h in r.kept] for r in found.collect()] == [["b", "c"], ["a", "c"], ["a"], []]


def test_every_identifier_of_a_long_expression_is_found(spark):
    names = ["MIT", "Apache-2.0", "MPL-2.0", "EPL-2.0", "ISC", "BSL-1.0", "CC0-1.0", "GPL-2.0-or-later", "LGPL-3.0-only", "Zlib"]
    docs = spark.createDataFrame([(1, "SPDX-License-Identifier: " + " OR ".join(names))], "doc_id long, text string")
    assert len(licenses.license_scan(docs).first().detections) == len(names)


def test_shards_hold_every_row_whole_and_fit_their_limit(spark):
    rows = [(i % 3, "x" * (i % 40), f"own {i}") for i in range(500)] + [(None, None, None), (7, "y" * 5000, "long")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    placed = sharding.assign_shards(docs, ["doc_id"], F.octet_length("text"), 1000)
    stored = sharding.write_shards(placed, new_folder(spark, "test_shards"))
    assert stored.columns == ["doc_id", "text", "shard", "_shard"]
    shards = defaultdict(list)
    for row in stored.collect():
        shards[row._shard].append(tuple(row)[:3])
    assert sorted((r for part in shards.values() for r in part), key=repr) == sorted(rows, key=repr)
    sizes = {name: sum(len(r[1] or "") for r in part) for name, part in shards.items()}
    assert all(size <= 1000 or len(shards[name]) == 1 for name, size in sizes.items())
    assert not any(a != b and b.startswith(a) for a in shards for b in shards)  # no shard lies inside another
    assert all(size + sum(n for b, n in sizes.items() if b.startswith(a[:-1]) and b != a) > 1000 for a, size in sizes.items())
    empty = sharding.assign_shards(docs.limit(0), ["doc_id"], F.octet_length("text"), 1000)
    assert sharding.write_shards(empty, new_folder(spark, "test_shards")).count() == 0
