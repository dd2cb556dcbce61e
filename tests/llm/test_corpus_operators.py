"""Corpus operators on small made-up rows, against plain references; odd rows included."""

import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aeroframe.llm import bpe_codec, chat_format, decontamination, near_duplicates, pseudonyms, quality_rules
from aeroframe.llm import shuffled_shards, token_files
from aeroframe.llm.bpe_lexicon import Lexicon, build_lexicon
from aeroframe.llm.bpe_merge import encode_words
from aeroframe.llm.dart_minhash import signatures
from aeroframe.llm.token_counts import TokenCounter
from aeroframe.llm.tokenizer_spec import read_tokenizer
from aeroframe.llm.toxicity import toxicity_score, train_toxicity

PARTS = [" ", "  ", "\n", "\t", "a", "Über", "ß", "12", "'s", "<|endoftext|>", "\x1c", "\x85", "日本", "!?", "é", "Σ", "aaaa", "the"]
ODD_TEXTS = [None, "", " ", "x", "a" * 3000, "the the the", "the the the"]


def tokenizer(name):
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def mixed_texts(count):
    draw = random.Random(4)
    return ["".join(draw.choices(PARTS, k=draw.randrange(20))) for _ in range(count)]


def documents(spark, texts):
    """Rows with a column that clashes with the operators' own names."""
    rows = [(i, text, "en", "web", 0) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard int")


def test_token_counts_equal_the_library():
    texts = [text for text in [*mixed_texts(2000), *ODD_TEXTS] if text is not None]
    spec = tokenizer("byte_bpe_50k.json")
    want = [len(found.ids) for found in Tokenizer.from_str(spec).encode_batch(texts, add_special_tokens=False)]
    assert TokenCounter(spec).count(texts).tolist() == want


def test_lexicon_finds_its_words_and_no_others():
    entries = {word: np.arange(i + 1) for i, word in enumerate([b"a", b"ab", b"cab", b"dab", b"z"])}
    lexicon = Lexicon(build_lexicon(entries))
    places = lexicon.find([*entries, b"", b"da", b"abc"])
    assert (places[-3:] == -1).all()
    assert lexicon.ids_of(places[:-3])[1].tolist() == [1, 2, 3, 4, 5]
    assert Lexicon(build_lexicon({})).find([b"a"]).tolist() == [-1]


def test_encoding_and_decoding_equal_the_library(spark):
    texts = [*mixed_texts(300), *ODD_TEXTS]
    spec = tokenizer("word_bpe_49k.json")
    library, docs = Tokenizer.from_str(spec), documents(spark, texts)
    for size in (0, 5):
        ids = bpe_codec.encode("text", spec, bpe_codec.share_lexicon(docs, spec, limit=size))
        for row in docs.select("text", ids.alias("ids")).withColumn("back", bpe_codec.decode("ids", spec)).collect():
            assert row["ids"] == library.encode(row["text"] or "", add_special_tokens=False).ids
            assert row["back"] == library.decode(row["ids"], skip_special_tokens=False)


def test_token_files_hold_the_ids_in_order(spark, scratch_dir):
    texts, spec = [*mixed_texts(60), *ODD_TEXTS], tokenizer("word_bpe_49k.json")
    docs = documents(spark, texts)
    token_files.write_token_files(docs.orderBy(F.rand(1)), f"{scratch_dir}/ids", spec, 2)
    start = 0
    for row, text in zip(token_files.read_token_files(spark, f"{scratch_dir}/ids").orderBy("doc_id").collect(), texts, strict=True):
        ids = [*Tokenizer.from_str(spec).encode(text or "", add_special_tokens=False).ids, 2]
        assert row[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_token_files_encode_large_batches_in_parts():
    spec = tokenizer("word_bpe_49k.json")
    texts = ["made up " * 50_000, None, "words for " * 70_000, "the test"]
    parts = list(token_files.LibraryEncoder(spec).encode(pa.array(texts)))
    assert len(parts) > 1
    expected = [Tokenizer.from_str(spec).encode(text or "", add_special_tokens=False).ids for text in texts]
    assert np.concatenate([ids for ids, _ in parts]).tolist() == sum(expected, [])
    assert np.concatenate([sizes for _, sizes in parts]).tolist() == [len(ids) for ids in expected]


def test_token_files_encode_a_word_once_whatever_marks_follow():
    spec, texts = tokenizer("word_bpe_49k.json"), ["word word, Word. (word) word's", " word?! wörd wörd; İ. \u2260,", "<|endoftext|>, word,"]
    encoder = token_files.LibraryEncoder(spec)
    for text in texts:
        ((ids, _),) = encoder.encode(pa.array([text]))
        assert ids.tolist() == Tokenizer.from_str(spec).encode(text, add_special_tokens=False).ids
    assert {"word", "wörd"} <= set(encoder.table.numbers)
    assert not {"word.", "word?!", "wörd;"} & set(encoder.table.numbers)


def test_text_hashes_come_in_parts_and_need_little_memory():
    texts = pa.array(["made up words for a long text " * 2_000] * 60)
    tracemalloc.start()
    sizes = [len(part) for part in near_duplicates._occurrence_hashes(texts)]
    near_duplicates._band_keys(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(sizes) == len(texts)
    assert max(sizes) < len(texts) / 2
    assert peak < 64 << 20


def test_signatures_estimate_weighted_similarity():
    a, b = np.arange(300, dtype=np.uint64), np.arange(100, 400, dtype=np.uint64)
    found = signatures(np.concatenate([a, a, b, b]), np.repeat([0, 1], 600), 2, 4000)
    assert abs((found[0] == found[1]).mean() - 0.5) < 0.04


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(2)
    base = [[f"w{draw.randrange(900)}" for _ in range(120)] for _ in range(12)]
    texts = []
    for words in base:
        for changes in (0, 0, 1, 2):
            copy = list(words)
            for at in draw.sample(range(120), changes):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    texts += ODD_TEXTS
    words = [(text or "").split() for text in texts]
    shingles = [Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) for w in words]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(len(texts)):
            alike = words[i] and words[j] and (shingles[i] & shingles[j]).total() >= 0.8 * (shingles[i] | shingles[j]).total()
            if alike or (texts[i] or "") == (texts[j] or ""):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    assert {row["id"]: row["group_id"] for row in found} == dict(enumerate(group))
    assert sum(row["first"] for row in found) == len(set(group))


def test_near_duplicates_in_a_large_band_of_other_texts(spark):
    # Made-up texts with 176 common words and 24 others; each of the last pairs shares 4 of those, which makes it alike.
    common = [f"common{i}" for i in range(176)]
    texts = [" ".join([*common, *(f"own{i}x{j}" for j in range(24))]) for i in range(400)]
    pairs = [" ".join([*common, *(f"pair{i // 2}x{j}" for j in range(4)), *(f"half{i}x{j}" for j in range(20))]) for i in range(40)]
    found = near_duplicates.near_duplicate_groups(documents(spark, [*texts, *pairs])).collect()
    assert {row["id"]: row["group_id"] for row in found} == {i: i - i % 2 if i >= 400 else i for i in range(440)}


def test_leaked_items_are_found_and_shared_phrases_are_not(spark):
    words = [f"word{i}" for i in range(400)]
    items = [(i, " ".join(words[i * 20 : i * 20 + 18]), f"answer{i} word1 word2") for i in range(20)]
    items = spark.createDataFrame([*items, (20, None, None), (21, "", "x")], "item_id int, question string, answer string")
    leak = " ".join(["filler"] * 90 + words[60:78] + ["answer3", "word1", "word2"] + ["filler"] * 50)
    docs = documents(spark, [leak.upper(), " ".join(words[60:67]), " ".join(words[60:78]), *ODD_TEXTS])
    for size in (5, 1000):
        found = decontamination.find_leaks(docs, items, items_per_pass=size).collect()
        assert [(row["id"], row["item_id"]) for row in found] == [(0, 3)]
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0


def test_scores_of_leaks_do_not_depend_on_the_passes(spark):
    # Made-up items of different lengths that share some words; the texts hold most of each.
    words = [f"word{i}" for i in range(300)]
    parts = [[*words[i * 12 : i * 12 + 10 + i % 9], *words[: i % 5]] for i in range(20)]
    items = spark.createDataFrame([(i, " ".join(part), "") for i, part in enumerate(parts)], "item_id int, question string, answer string")
    docs = documents(spark, [" ".join(part[:-2]) for part in parts])
    one, many = (
        {(row["id"], row["item_id"]): round(row["score"], 9) for row in decontamination.find_leaks(docs, items, items_per_pass=size).collect()}
        for size in (1000, 5)
    )
    assert len(one) >= 20 and one == many


def test_chat_turns_are_located_and_read_back(spark):
    # Made-up turns that spell the template's control strings.
    turns = [("user", "### x\n</turn>"), ("assistant", "\\h </turn>\n"), ("assistant", ""), ("user", "\\")]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(turns)] + [(2, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    found = {row["id"]: row for row in chat_format.read_back(chat_format.format_conversations(table)).collect()}
    assert [tuple(turn) for turn in found[1]["turns"]] == turns
    assert found[1]["learned"] == "\\h </turn>\n"
    assert [tuple(turn) for turn in found[2]["turns"]] == [("", "")]
    newest_only = chat_format.format_conversations(table, template=lambda turns: str(len(turns)) + "".join(t for _, t in turns[-1:]))
    assert {row["id"]: row["rewrites_history"] for row in newest_only.collect()}[1]


def test_chat_roles_with_line_feeds_and_left_out_turns():
    # Made-up turns.
    turns = [("system\n\\n", "Be brief."), ("user", "a\nb"), ("assistant", "\\n")]
    assert chat_format.read_turns(chat_format.turn_template(turns)) == turns

    def without_system(shown):
        return "".join(f"<{text}>" for role, text in shown if not role.startswith("system"))

    output, spans = chat_format.locate_turns(turns, without_system, frozenset(["assistant"]))
    assert [output[s["text_begin"] : s["text_end"]] for s in spans] == ["", "a\nb", "\\n"]
    assert [output[s["begin"] : s["end"]] for s in spans] == ["", "<a\nb>", "<\\n>"]


def test_pseudonyms_keep_formats_and_link_equal_values(spark):
    # Made-up personal data; the first card number has a right check digit, the second does not.
    texts = [
        "card 4111 1111 1111 1111 and 4111111111111112",
        "4111111111111111 on 2001-02-28, not 2001-02-31",
        "write to ann.lee@mail.example.com or +1 (212) 555-0143",
        "at 10.0.0.255, 123-45-6789",
        *ODD_TEXTS,
    ]
    out = pseudonyms.pseudonymize(documents(spark, texts), "key", count_col="shard").orderBy("doc_id").collect()
    new = [row["text"] for row in out]
    assert [row["shard"] for row in out] == [1, 2, 2, 2, *[0] * len(ODD_TEXTS)]
    assert new[0].endswith("4111111111111112") and new[1].endswith("not 2001-02-31")
    assert new[0][5:24].replace(" ", "") == new[1][:16] != "4111111111111111"
    assert "ann" not in new[2] and "555-0143" not in new[2] and new[4:] == ODD_TEXTS
    digits = spark.range(1000).select(F.expr(pseudonyms.permute_digits("lpad(CAST(id AS STRING), 3, '0')", "'k'")).alias("p"))
    assert digits.distinct().count() == 1000


def test_plans_do_not_show_the_key(spark):
    # A made-up address.
    docs = spark.createDataFrame([(1, "write to ann.lee@example.org")], "doc_id long, text string")
    changed = pseudonyms.pseudonymize(docs, "hidden key")
    assert changed.first()["text"] != docs.first()["text"]
    assert "hidden key" not in changed._jdf.queryExecution().toString()


def test_pseudonyms_of_foreign_numbers_accounts_and_secrets(spark):
    # Made-up values; the IBANs have right check digits, the last one does not.
    private = [
        "+44 20 7946 0958", "+442079460958", "+49 30 1234567", "+34 612 345 678", "+33 1 23 45 67 89", "DB_PASSWORD=correcthorse",
        "access_token = 9f8e7d6c5b4a", "secret: abcdefghijk1", "GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432",
    ]
    plain = ["version 1.2.3.4", "GB82 WEST 1234 5698 7654 33", "token: international rules", "password = short", "+1 2 3"]
    docs = documents(spark, [f"see {value}, please" for value in [*private, *plain]])
    new = [row["text"][4:-8] for row in pseudonyms.pseudonymize(docs, "key").orderBy("doc_id").collect()]
    assert all(a != b and len(a) == len(b) for a, b in zip(new, private)) and new[len(private):] == plain
    assert new[0].replace(" ", "") == new[1] and new[1].startswith("+44") and new[4].startswith("+33 ")
    assert new[5].startswith("DB_PASSWORD=") and new[6].startswith("access_token = ")
    account = new[9]
    assert new[8].replace(" ", "") == account and account.startswith("GB")
    assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def test_long_words_equal_the_library():
    # One word of 200,000 letters, made up of a few that merge in many ways.
    draw = random.Random(1)
    word = "".join(draw.choices("theanriu", k=200_000))
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        spec = tokenizer(name)
        ids, sizes = encode_words(spec, ["the", word, "an"])
        library = Tokenizer.from_str(spec)
        want = [library.encode(text, add_special_tokens=False).ids for text in ("the", word, "an")]
        assert ids.tolist() == sum(want, []) and sizes.tolist() == list(map(len, want))


def test_quality_verdicts_follow_the_group(spark):
    draw = random.Random(1)
    plain = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(80)) for _ in range(40)]
    texts = [*plain, plain[0].replace(" ", " ### "), "same words here " * 30, *ODD_TEXTS]
    found = quality_rules.quality_verdicts(documents(spark, texts)).orderBy("id").collect()
    assert [row["kept"] for row in found] == [True] * 40 + [False] * (2 + len(ODD_TEXTS))
    assert found[41]["n_repeat_words"] == 90 and found[41]["base_failed"]


def test_quality_limits_hold_in_sources_with_much_junk(spark):
    # Made-up texts: junk with a symbol after every word is 40 % of one source and 70 % of another.
    draw = random.Random(1)
    rows = []
    for source, junk in (("clean", 0), ("mixed", 40), ("mostly junk", 70)):
        for i in range(100):
            words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(80)]
            rows.append((len(rows), (" # " if i < junk else " ").join(words), "en", source, i >= junk))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, good boolean")
    found = quality_rules.quality_verdicts(docs).collect()
    assert {row["id"]: row["kept"] for row in found} == {row[0]: row[4] for row in rows}


def test_shards_hold_every_row_once_and_repeat_with_the_seed(spark, scratch_dir):
    docs = documents(spark, [*mixed_texts(200), *ODD_TEXTS])
    runs = []
    for name, parts in (("a", 1), ("b", 5)):
        rows = shuffled_shards.write_shuffled_shards(docs.repartition(parts), f"{scratch_dir}/{name}", 3, bucket_bytes=1500).collect()
        runs.append(sorted((row["shard"], row["slot"], row["doc_id"]) for row in rows))
    assert runs[0] == runs[1] and sorted(doc for _, _, doc in runs[0]) == list(range(docs.count()))
    for shard in range(3):
        slots = [slot for own, slot, _ in runs[0] if own == shard]
        assert slots == list(range(len(slots)))
    grown = docs.select(shuffled_shards.shard_of("doc_id", 3).alias("a"), shuffled_shards.shard_of("doc_id", 4).alias("b"))
    assert grown.where("a <> b AND b <> 3").count() == 0


def test_toxicity_learns_word_parts(spark):
    # Made-up insults: words that begin with "grumbl".
    draw = random.Random(3)

    def word():
        return "".join(draw.choices("aeioulmnrst", k=6))

    texts = [" ".join([*(word() for _ in range(40)), *(["grumbl" + word()] * (i % 2))]) for i in range(400)]
    docs = documents(spark, [*texts, *ODD_TEXTS])
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (7000, None)], "doc_id long, toxic int")
    scores = docs.select("doc_id", toxicity_score(docs, "text", train_toxicity(docs, labels)).alias("s")).orderBy("doc_id").collect()
    assert np.mean([(row["s"] >= 0.3) == (row["doc_id"] % 2 == 1) for row in scores[200:400]]) > 0.95
    nothing = train_toxicity(docs, labels.limit(0))
    assert docs.select(toxicity_score(docs, "text", nothing).alias("s")).agg(F.max("s")).first()[0] < 1e-9
