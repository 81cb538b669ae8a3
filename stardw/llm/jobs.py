"""The text operations applied to a folder of tables: each job takes (spark, folder) and returns one table.

Tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding, label), each as ``{folder}/{table}.parquet``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stardw.llm import decontamination, licenses, mixing, neardup, quality, sharding, tokencount, tokens, topk, toxicity, veccodes, warc
from stardw.llm.spread import join_spread
from stardw.llm.storage import saved
from stardw.session import new_location

SHARD_BYTES = 64 << 20
#: Tokens that a model takes at a time.
TOKEN_LIMIT = 1024


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the number of edits."""
    return decontamination.leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document, read back from the shards written, of at most 64 MiB of text each."""
    placed = sharding.assign_shards(_table(spark, folder, "documents"), ["doc_id"], F.octet_length("text"), SHARD_BYTES)
    stored = sharding.write_shards(placed, new_location(spark, "llm", "document_shards"))
    docs = stored.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), F.col(stored.columns[-1]).alias("shard"))
    sizes = docs.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"), F.count("*").alias("shard_rows"))
    return docs.join(sizes, "shard").select("doc_id", "n_bytes", "shard", F.length("shard").alias("depth"), "shard_bytes", "shard_rows")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest inner products for each vector whose id is divisible by 50."""
    found = topk.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mixture of sources by weights 5, 2, 1 takes."""
    mixed = mixing.mixture(_table(spark, folder, "documents"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc.doc_id", "size", "source_size", "target", taken, "doc.source", "copies")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record, read back from the WARC archives written for them."""
    return warc.archived(_table(spark, folder, "pages"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, read back from the token files."""
    return tokens.tokenized(_table(spark, folder, "documents"), tokenizer_path())


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents that share at least 85 % of their three-word shingles."""
    found = neardup.near_duplicates(_table(spark, folder, "documents"), words=3, similarity=0.85)
    return found.withColumnRenamed("id", "doc_id")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Base phrases and license labels of each document; the score is the surest detection's, 0.5 for a base phrase alone."""
    found = licenses.license_scan(_table(spark, folder, "documents"))
    labels = F.array_sort(F.array_union("base_labels", F.transform("detections", lambda d: d["label"])))
    score = F.greatest(F.coalesce(F.array_max(F.transform("detections", lambda d: d["confidence"])), F.lit(0.0)), F.when(F.col("n_base") > 0, 0.5))
    return found.select(
        "doc.doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        score.alias("score"),
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity; labels of ids whose CRC-32 leaves 1 modulo 3 are held out."""

    def held_out(column: str) -> Column:
        return F.coalesce(F.crc32(F.col(column).cast("string")) % 3 == 1, F.lit(False))

    scored = toxicity.toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"), ~held_out("id"))
    predicted = (F.col("score") >= 0.7).cast("int")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", predicted.alias("predicted"))


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that importance resampling towards good texts keeps, with their log weights."""
    fitted = quality.Resampling(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return fitted.scores.where("kept").select(F.col("id").alias("doc_id"), "log_ratio")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a model takes at a time."""
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as source:
        counts = tokencount.token_counts(_table(spark, folder, "documents"), source.read())
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's code in four bytes, its error, and the error of all vectors with its label."""
    codes, books = veccodes.vector_codes(_table(spark, folder, "embeddings"), F.col("label"))
    codes = saved(codes.withColumnRenamed("carried", "label"), "vector_codes")
    errors = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("code", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")), "")
    named = join_spread(codes, errors, "label", F.col("id"))
    return named.select(F.col("id").alias("vec_id"), code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
