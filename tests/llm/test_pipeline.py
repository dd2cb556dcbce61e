"""The stages of the corpus pipeline on small made-up tables."""

import random

import corpus_pipeline
from aeroframe.llm import queries
from tokenizers import Tokenizer

KINDS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def stored(spark, folder, **tables):
    for name, kind in KINDS.items():
        spark.createDataFrame(tables.get(name, []), kind).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_drops_or_changes_its_own_documents(spark, tmp_path):
    draw = random.Random(7)
    vocabulary = ["".join(draw.choices("abcdeilmnorst", k=6)) for _ in range(400)]

    def prose(*extra):
        words = [*draw.choices(vocabulary, k=60), *extra]
        draw.shuffle(words)
        return " ".join(words)

    # Made-up texts: every second of the first 80 documents holds words that stand for abuse.
    texts = [prose(*["zzgrukk", "zzgrukker"] * 4) if i % 2 else prose() for i in range(80)]
    item = " ".join(draw.choices(vocabulary, k=30)) + ". " + " ".join(draw.choices(vocabulary, k=12)) + "."
    near = texts[0] + " indeed"
    texts += [near, texts[0], f"{prose()} {item} {prose()}", prose() + " call +44 20 7946 0958", None, ""]
    folder = stored(
        spark, tmp_path,
        documents=[(i, text, "en", "web", 0) for i, text in enumerate(texts)],
        labels=[(i, 1, i % 2) for i in range(80)],
        benchmark=[(1, item)],
    )
    out = {row["doc_id"]: row["ids"] for row in corpus_pipeline.run(spark, folder).collect()}
    # Toxic texts, copies of text 0, the leaked item and the second of two empty texts are gone.
    assert sorted(out) == [*range(0, 80, 2), 83, 84]
    library = Tokenizer.from_str(queries._tokenizer("word_bpe_49k.json"))
    assert out[2] == library.encode(texts[2], add_special_tokens=False).ids
    assert out[83] != library.encode(texts[83], add_special_tokens=False).ids and out[84] == []


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, stored(spark, tmp_path)).count() == 0
