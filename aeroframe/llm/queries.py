"""The corpus operators applied to the standard tables of one folder.

Every function takes (spark, folder) and covers the whole table: ``documents``
(doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``conversations`` (conv_id, turn, role, text) or
``embeddings`` (vec_id, embedding).
Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroframe.llm import bpe_codec, token_files
from aeroframe.llm.chat_format import format_conversations, read_back
from aeroframe.llm.conversation_repair import repair_conversations
from aeroframe.llm.decontamination import find_leaks
from aeroframe.llm.near_duplicates import near_duplicate_groups
from aeroframe.llm.pseudonyms import pseudonymize
from aeroframe.llm.quality_rules import quality_verdicts
from aeroframe.llm.shared_lines import drop_shared_lines, split_lines
from aeroframe.llm.shuffled_shards import record_size, shard_of, write_shuffled_shards
from aeroframe.llm.simplex_clusters import cluster_vectors
from aeroframe.llm.token_counts import token_count
from aeroframe.llm.tokenizer_spec import read_tokenizer
from aeroframe.llm.toxicity import toxicity_score, train_toxicity
from aeroframe.session import work_dir

TOXIC_FROM = 0.3
CONTEXT_TOKENS = 1024
SHARDS = 24
DOCUMENT_END = 2
# Not a secret: production runs pass a key of their own to ``pseudonymize``.
EXAMPLE_KEY = "example key"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def _held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out of training to test it."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = train_toxicity(docs, labels.where(~_held_out("doc_id")))
    scored = docs.select("doc_id", _held_out("doc_id").alias("held_out"), toxicity_score(docs, "text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context of 1,024 tokens."""
    counted = _table(spark, folder, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_count("text", _tokenizer("byte_bpe_50k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes every document; returns token counts and digests of the ids and of the decoded text."""
    docs, tokenizer = _table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json")
    converted = bpe_codec.round_trip(docs, tokenizer, bpe_codec.share_lexicon(docs, tokenizer))
    return converted.select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the corpus as binary token files and returns what they hold per document."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, _tokenizer("word_bpe_49k.json"), DOCUMENT_END)
    return token_files.read_token_files(spark, path)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the items found."""
    found = find_leaks(_table(spark, folder, "documents"), benchmark_items(_table(spark, folder, "benchmark")))
    return found.withColumnRenamed("id", "doc_id")


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Items as question and answer: an item's last sentence is what is asked for."""
    parts = r"(?s)^(.*[.!?])\s+(\S.*)$"
    answer = F.regexp_extract("text", parts, 2)
    question = F.when(answer == "", F.col("text")).otherwise(F.regexp_extract("text", parts, 1))
    return benchmark.select("item_id", question.alias("question"), answer.alias("answer"))


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Formats all conversations and returns what is read back from the output, with digests of turns and learned text."""
    turn = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back(format_conversations(conversations)).select(
        F.col("id").alias("conv_id"),
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(turn, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced by pseudonyms, and the number of values replaced."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return pseudonymize(docs, EXAMPLE_KEY, count_col="n_replaced")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest doc_id among its near duplicates, itself included."""
    groups = near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.col("group_id").alias("class_id"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return quality_verdicts(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the corpus as 24 shuffled shards and returns each document's place in them."""
    docs = _table(spark, folder, "documents")
    written = write_shuffled_shards(docs, work_dir(spark, "shards"), SHARDS)
    return written.select(
        "doc_id",
        record_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of("doc_id", SHARDS + 1).alias("grown_shard"),
    )


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many of them it loses because other documents hold them, and a digest of the rest."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", F.size(split_lines("text")).cast("bigint").alias("n_lines"))
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def repaired_chats(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``ids`` (conv_id), also of those without turns."""
    repair = repair_conversations(conversations)
    line = F.concat("role", F.lit(":"), "text")
    texts = repair.turns.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("number", line.alias("line")))).alias("lines"))
    texts = texts.select("id", F.array_join("lines.line", "\n").alias("repaired"))
    reports = ids.select("conv_id").distinct().join(repair.reports, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return reports.join(texts, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(
        "conv_id",
        *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.sha2(F.coalesce("repaired", F.lit("")), 256).alias("repaired_sha256"),
    )


def clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every complete vector, its squared distance to the centroid, and the inertias."""
    return cluster_vectors(_table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")
