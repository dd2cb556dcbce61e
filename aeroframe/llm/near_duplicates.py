"""Groups of near-duplicate texts, by weighted MinHash signatures and a banded join.

Two texts are near duplicates if the weighted Jaccard similarity of their
five-word shingles (shared occurrences over all occurrences) reaches 0.8. The
steps, each a distributed table:

1. Equal texts become one entry, so thousands of copies cost no more than one.
2. Each entry gets a signature of 64 coordinates, cut into 16 bands of 4. Two
   texts with similarity 0.8 share at least one band with a chance of 0.9998.
3. Within a band, members are compared with one leader: the text that shares
   the most bands with others, which in a family of edited copies is the one
   that the rest was copied from. So pairs grow with the members of a band, not
   with their square. They are checked exactly on the shingles of the whole
   texts, and links are joined into groups.
4. Leaders join most of a family, but not two texts that are only like each
   other. So the texts of the bands that still hold different groups are joined
   on their rarest shingles, which finds every link left between the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroframe.llm import words
from aeroframe.llm.dart_minhash import occurrences, signatures
from aeroframe.operators.graph import component_labels
from aeroframe.operators.tables import materialize

SHINGLE_WORDS = 5
BANDS = 16
BAND_ROWS = 4


def shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[tuple[words.Block, np.ndarray, np.ndarray]]:
    """(block, shingle hashes, text number within the block) for each block of texts.

    Words are runs of letters and digits, letter case folded. A text with
    fewer than ``size`` words is one shingle, and so is one without any word,
    unless it is empty.
    """
    for block in words.blocks(texts, lower=True):
        found = words.pieces(block, words.NOT_ALPHANUMERIC)
        hashed = words.hashes(block, found)
        joined, first = words.windows(hashed, found.bounds, size)
        short = np.flatnonzero((found.per_text < size) & (block.ends > block.begins))
        whole = []
        for i in short:
            own = hashed[found.bounds[i] : found.bounds[i + 1]]
            if not len(own):
                span = words.Pieces(block.begins[i : i + 1], block.ends[i : i + 1], np.array([0, 1]))
                own = words.hashes(block, span)
            whole.append(words.chain(*own.reshape(-1, 1))[0])
        yield (
            block,
            np.concatenate([joined, np.array(whole, dtype=np.uint64)]),
            np.concatenate([found.text_of()[first], short]),
        )


def _band_keys(texts: pa.Array) -> pa.Array:
    """Per text, one key for each band of its signature; none for an empty text."""
    keys, sizes = [], []
    for block, elements, owner in shingles(texts):
        signature = signatures(elements, owner, block.texts, BANDS * BAND_ROWS)
        bands = signature.reshape(block.texts, BANDS, BAND_ROWS)
        key = words.chain(*[bands[:, :, i] for i in range(BAND_ROWS)]) + np.arange(BANDS, dtype=np.uint64)
        filled = block.ends > block.begins
        keys.append(words.mix(key)[filled].ravel())
        sizes.append(filled * BANDS)
    if not keys:
        return pa.array([], pa.list_(pa.int64()))
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys).view(np.int64)))


def _occurrence_hashes(texts: pa.Array) -> Iterator[pa.ListArray]:
    """Per text, one number for every occurrence of a shingle; equal texts have equal sets of numbers.

    Comes in parts of consecutive texts, as the numbers take more memory than the texts.
    """
    for block, elements, owner in shingles(texts):
        once, owner = occurrences(elements, owner)
        offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=block.texts))]).astype(np.int32)
        yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(once[np.argsort(owner, kind="stable")].view(np.int64)))


def _text_key(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _signed(texts: DataFrame) -> DataFrame:
    """(id, key, bands) of every row of ``texts`` (id, key, text)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column("id"), batch.column("key"), _band_keys(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "key", "bands"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(sign, f"id {kind}, key binary, bands array<bigint>")


def _with_shingles(texts: DataFrame) -> DataFrame:
    """(key, shingles) of every row of ``texts`` (key, text)."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in _occurrence_hashes(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(done, len(part)), part], ["key", "shingles"])
                done += len(part)

    return texts.select("key", "text").mapInArrow(extract, "key binary, shingles array<bigint>")


def _alike(pairs: DataFrame, pool: DataFrame, threshold: float) -> DataFrame:
    """The pairs (src, dst) whose texts' ``shingles`` in ``pool`` reach the threshold."""
    shared = F.size(F.array_intersect("left", "right"))
    compared = (
        pairs.join(pool.select(F.col("key").alias("src"), F.col("shingles").alias("left")), "src")
        .join(pool.select(F.col("key").alias("dst"), F.col("shingles").alias("right")), "dst")
        .select("src", "dst", F.size("left").alias("a"), F.size("right").alias("b"), shared.alias("shared"))
    )
    return materialize(compared.where(F.col("shared") / (F.col("a") + F.col("b") - F.col("shared")) >= threshold).select("src", "dst"), "links")


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (key, id, group) with the groups that the links (src, dst) connect made one; only links between groups are labelled."""
    if links.isEmpty():
        return groups
    src, dst = (groups.select(F.col("key").alias(end), F.col("group").alias(f"{end}_group")) for end in ("src", "dst"))
    between = links.join(src, "src").join(dst, "dst").select(F.col("src_group").alias("src"), F.col("dst_group").alias("dst"))
    labels = component_labels(between)
    joined = groups.join(labels, groups["group"] == labels["node"], "left").select("key", "id", F.coalesce("label", "group").alias("group"))
    return materialize(joined, "groups")


def _pairs_between_groups(members: DataFrame, pool: DataFrame, threshold: float) -> DataFrame:
    """All pairs (src, dst) of ``members`` (key, group) in different groups whose texts can reach the threshold, each once.

    The shingles of every text are put in the same order, those of the fewest
    texts first. Behind the first shingle that two texts share, both need as
    many more as the threshold asks them to share, so only a text's first
    shingles have to be joined. Shingles found in one group only are left out,
    as no pair between groups shares them.
    """
    texts = pool.join(members, "key")
    listed = texts.select("key", "group", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    spread = listed.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts"), F.min("group").alias("a"), F.max("group").alias("b"))
    ordered = (
        listed.join(spread.where("a != b").select("shingle", "texts"), "shingle")
        .groupBy("key", "group", "size")
        .agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("common"))
        .select("key", "group", "size", F.size("common").alias("count"), F.posexplode("common").alias("place", "entry"))
        .select("key", "group", "size", F.col("entry.shingle").alias("shingle"), (F.col("count") - F.col("place")).alias("left"))
    )
    # Texts of sizes a and b reach the threshold if they share this part of a + b; the margin is for rounding.
    part, margin = threshold / (1 + threshold), 1e-6
    first = materialize(ordered.where(F.col("left") >= threshold * F.col("size") - margin), "rarest-shingles")
    a, b = first.alias("a"), first.where(F.col("left") >= 2 * part * F.col("size") - margin).alias("b")
    # The second text is the smaller one, which has to share more of its shingles.
    close = (
        (F.col("a.shingle") == F.col("b.shingle"))
        & (F.col("a.group") != F.col("b.group"))
        & (F.struct("a.size", "a.key") > F.struct("b.size", "b.key"))
        & (F.least("a.left", "b.left") >= part * (F.col("a.size") + F.col("b.size")) - margin)
    )
    return a.join(b, close).select(F.col("a.key").alias("src"), F.col("b.key").alias("dst")).distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8
) -> DataFrame:
    """(id, key, group_id, first) for every row of ``docs``: its text's key and its group.

    ``group_id`` is the smallest id in the group, and ``first`` marks the row
    that stands for the group. A text without near duplicates is a group of
    its own. NULL counts as an empty text; empty texts are equal and form one
    group, as do all rows with equal texts. Of rows that repeat both id and
    text, each carries the same mark. NULL ids come after all others.
    """
    texts = docs.select(F.col(id_col).alias("id"), _text_key(F.col(text_col)).alias("key"), F.col(text_col).alias("text"))
    signed = materialize(_signed(texts), "signatures")
    distinct = materialize(
        signed.groupBy("key").agg(F.min("id").alias("id"), F.any_value("bands").alias("bands")), "distinct-texts"
    )
    # What is known of each band is stored before it joins the band's members: Spark can split a join of two plain
    # shuffles, so that a band with very many members is shared by several tasks.
    bands = distinct.select("key", F.explode("bands").alias("band"))
    shared = materialize(bands.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "shared-bands")
    central = bands.join(shared, "band").groupBy("key").agg(F.sum("members").alias("weight"), F.collect_list("band").alias("bands"))
    central = materialize(central, "band-members")
    members = central.select(F.explode("bands").alias("band"), "key", "weight")
    chosen = distinct.join(central, "key", "left_semi")
    candidates = texts.join(chosen, texts["id"].eqNullSafe(chosen["id"]) & (texts["key"] == chosen["key"]), "left_semi")
    pool = materialize(_with_shingles(candidates.dropDuplicates(["key"])), "candidate-shingles")

    leaders = materialize(members.groupBy("band").agg(F.max_by("key", F.struct("weight", "key")).alias("leader")), "band-leaders")
    pairs = (
        members.join(leaders, "band")
        .where(F.col("key") != F.col("leader"))
        .select(F.least("key", "leader").alias("src"), F.greatest("key", "leader").alias("dst"))
        .distinct()
    )
    groups = _joined(distinct.select("key", "id", F.col("key").alias("group")), _alike(pairs, pool, threshold))

    grouped = members.join(groups.select("key", "group"), "key")
    open_bands = grouped.groupBy("band").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a != b")
    left = materialize(grouped.join(materialize(open_bands, "open-bands"), "band", "left_semi").select("key", "group").distinct(), "open-texts")
    groups = _joined(groups, _alike(_pairs_between_groups(left, pool, threshold), pool, threshold))
    firsts = groups.groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("first"))
    groups = groups.drop("id").join(firsts, "group").select("key", F.col("first.id").alias("group_id"), F.col("first.key").alias("first_key"))
    return (
        signed.select("id", "key")
        .join(groups, "key")
        .select("id", "key", "group_id", (F.col("id").eqNullSafe(F.col("group_id")) & (F.col("key") == F.col("first_key"))).alias("first"))
    )


def keep_first_of_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8
) -> DataFrame:
    """The rows of ``docs``, all columns kept, with one row for each group of near duplicates: that with the smallest id."""
    groups = near_duplicate_groups(docs, id_col, text_col, threshold)
    firsts = materialize(groups.where("first").groupBy("id", "key").agg(F.count(F.lit(1)).alias("rows")), "first-texts")
    same = docs[id_col].eqNullSafe(firsts["id"]) & (_text_key(docs[text_col]) == firsts["key"])
    kept = docs.join(firsts, same, "left_semi")
    if firsts.where("rows > 1").isEmpty():
        return kept
    return kept.dropDuplicates([id_col, text_col])
