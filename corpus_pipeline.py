"""Prepares a document corpus for language-model training, stage by stage.

Each stage reads what the stage before it kept, and its result is stored before
the next one starts. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aeroframe.llm import bpe_codec, queries
from aeroframe.llm.decontamination import find_leaks
from aeroframe.llm.near_duplicates import keep_first_of_groups
from aeroframe.llm.pseudonyms import pseudonymize
from aeroframe.llm.tokenizer_spec import read_tokenizer
from aeroframe.llm.toxicity import toxicity_score, train_toxicity
from aeroframe.operators.tables import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a classifier trained on the table ``labels`` finds toxic."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity_score(docs, "text", model) < queries.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document, that with the smallest id, of each group of near duplicates."""
    return keep_first_of_groups(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the table ``benchmark``; rows without an id are kept."""
    items = queries.benchmark_items(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaks = find_leaks(docs, items).select("id").distinct()
    return docs.join(leaks, docs["doc_id"] == leaks["id"], "left_anti")


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by pseudonyms."""
    return pseudonymize(docs, queries.EXAMPLE_KEY)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' ids with the token ids of their texts."""
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    lexicon = bpe_codec.share_lexicon(docs, tokenizer)
    return docs.select("doc_id", bpe_codec.encode("text", tokenizer, lexicon).alias("ids"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("private data", replace_private_data),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of ``sf_dir`` and returns the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
