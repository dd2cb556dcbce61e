"""BPE encoding and decoding of whole texts with a lexicon of frequent words.

For tokenizers that drop white space. The words that are most frequent in the
corpus are compiled into a lexicon with their ids (see ``bpe_lexicon``), and
every other word is merged exactly, so the ids are those of the tokenizer's own
library whatever the lexicon holds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroframe.llm.binary_files import open_numbers, write_numbers
from aeroframe.llm.bpe_lexicon import Lexicon, build_lexicon
from aeroframe.llm.bpe_merge import encode_words
from aeroframe.llm.tokenizer_spec import TokenizerSpec, WordTable, gather, tokenizer_spec
from aeroframe.operators.tables import materialize
from aeroframe.session import work_dir

LEXICON_WORDS = 1 << 16
# Limits of what a task holds at once: different words while it counts, and bytes of text while it encodes.
COUNTED_WORDS = 1 << 17
SLICE_BYTES = 1 << 20


def split_words(text: bytes, spec: TokenizerSpec) -> list[bytes]:
    """The words between ASCII white space, in lower case where the tokenizer ignores case.

    Only ASCII letters are lowered here, and none in a text that may spell a special token.
    """
    if spec.lowers_case() and not any(special.encode() in text.lower() for special in spec.special):
        text = text.lower()
    return text.split()


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of about ``size`` bytes, so that few words are held at once; a longer text is a part of its own."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // size)) + 1
    for begin, end in zip([0, *cuts], [*cuts, len(texts)], strict=True):
        yield texts.slice(begin, end - begin)


def frequent_words(docs: DataFrame, tokenizer: str, text_col: str = "text", limit: int = LEXICON_WORDS) -> DataFrame:
    """(word, n): the ``limit`` most frequent words of all texts; ties go to the smaller word.

    Rare words are dropped before the top is taken: words are first counted by
    the magnitude of their frequency, which shows how rare the last of the top can be.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec, words = tokenizer_spec(tokenizer), Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.binary()), pa.array(words.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                words.update(split_words((text.as_py() or "").encode(), spec))
                if len(words) > COUNTED_WORDS:
                    yield counted()
                    words.clear()
        yield counted()

    counted = docs.select(text_col).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counted = materialize(counted, "word-counts")
    magnitude = F.floor(F.log2("n"))
    sizes = counted.groupBy(magnitude.alias("magnitude")).count().collect()
    least, found = 0, 0
    for row in sorted(sizes, reverse=True):
        least, found = row["magnitude"], found + row["count"]
        if found >= limit:
            break
    return counted.where(F.col("n") >= F.lit(2**least)).orderBy(F.col("n").desc(), "word").limit(limit)


def _word_ids(tokenizer: str, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each word by exact merging; words that spell a special token go to the library."""
    spec = tokenizer_spec(tokenizer)
    texts = [word.decode() for word in words]
    ids, sizes = encode_words(tokenizer, texts)
    marked = [i for i, text in enumerate(texts) if any(special in text for special in spec.special)]
    if not marked:
        return ids, sizes
    rows = np.split(ids, np.cumsum(sizes)[:-1])
    for i in marked:
        rows[i] = np.array(spec.library.encode(texts[i], add_special_tokens=False).ids, np.int64)
    return np.concatenate(rows), np.fromiter(map(len, rows), np.int64, len(rows))


def share_lexicon(docs: DataFrame, tokenizer: str, text_col: str = "text", limit: int = LEXICON_WORDS) -> str:
    """Compiles the frequent words of ``docs`` into a file in the shared checkpoint folder; returns its path.

    The lexicon has at most ``limit`` words, a few megabytes. One task compiles
    it, so that the driver holds neither the words nor the tokenizer.
    """
    path = f"{work_dir(docs.sparkSession, 'lexicon')}/words"

    def compile_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = [word for batch in batches for word in batch.column("word").to_pylist()]
        ids, sizes = _word_ids(tokenizer, words) if words else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        entries = dict(zip(words, np.split(ids, np.cumsum(sizes)[:-1]), strict=True)) if words else {}
        write_numbers(path, build_lexicon(entries))
        yield pa.RecordBatch.from_arrays([pa.array([len(words)])], ["words"])

    top = frequent_words(docs, tokenizer, text_col, limit).select("word").coalesce(1)
    if not top.mapInArrow(compile_words, "words bigint").collect():
        # Spark runs no task for a table that it knows to be empty.
        write_numbers(path, build_lexicon({}))
    return path


class Encoder:
    """Encodes texts with the lexicon and exact merges, remembering the words met."""

    def __init__(self, tokenizer: str, lexicon: Lexicon):
        self.spec, self.tokenizer, self.lexicon = tokenizer_spec(tokenizer), tokenizer, lexicon
        if not (self.spec.drops_spaces() and self.spec.joins_with_spaces):
            raise ValueError("the tokenizer must drop white space and join tokens with spaces")
        self.table = WordTable(self._encode)

    def _encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        place = self.lexicon.find(words)
        known, unseen = place >= 0, np.flatnonzero(place < 0)
        ids, sizes = self.lexicon.ids_of(place[known])
        other_ids, other_sizes = _word_ids(self.tokenizer, [words[i] for i in unseen])
        all_sizes, starts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        all_sizes[known], all_sizes[unseen] = sizes, other_sizes
        starts[known], starts[unseen] = np.cumsum(sizes) - sizes, len(ids) + np.cumsum(other_sizes) - other_sizes
        return gather(np.concatenate([ids, other_ids]), starts, all_sizes), all_sizes

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return pa.concat_arrays([self._encode_texts(part) for part in text_slices(texts)])

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        rows = pc.fill_null(texts, "").cast(pa.binary()).to_pylist()
        ids, sizes = self.table.encode_texts(split_words(row, self.spec) for row in rows)
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32)))


@lru_cache(maxsize=1)
def _encoder(tokenizer: str, lexicon: str) -> Encoder:
    return Encoder(tokenizer, Lexicon(open_numbers(lexicon, "<u4")))


def encode(text: Column | str, tokenizer: str, lexicon: str) -> Column:
    """The token ids of ``text`` without added special tokens; an empty array for NULL and empty texts."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(tokenizer, lexicon)
        # Spark takes the ids in parts, so neither side holds those of a whole batch.
        for texts in batches:
            for part in text_slices(texts):
                yield encoder.encode(part)

    return ids(text)


class Decoder:
    """Joins the names of token ids to texts."""

    def __init__(self, tokenizer: str):
        spec = tokenizer_spec(tokenizer)
        self.names = np.full(spec.size, "", dtype=object)
        for name, number in [*spec.vocab.items(), *spec.special.items()]:
            self.names[number] = name

    def decode(self, rows: pa.ListArray) -> pa.Array:
        ids = rows.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False)).tolist()
        return pa.array([" ".join(self.names[ids[a:b]].tolist()) for a, b in zip([0, *ends[:-1]], ends, strict=True)], pa.string())


def decode(ids: Column | str, tokenizer: str) -> Column:
    """The text of token ids, special tokens included; NULL ids count as none."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(tokenizer)
        for rows in batches:
            yield decoder.decode(rows)

    return texts(ids)


def round_trip(docs: DataFrame, tokenizer: str, lexicon: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids, decoded) of every row: its token ids as in ``encode``, and their text as in ``decode``.

    Both steps share one Python worker and one copy of the tokenizer, and pass
    on a small part of the texts at a time.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _encoder(tokenizer, lexicon), Decoder(tokenizer)
        for batch in batches:
            done = 0
            for part in text_slices(batch.column("text")):
                ids = encoder.encode(part)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(done, len(part)), ids, decoder.decode(ids)], ["id", "ids", "decoded"])
                done += len(part)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(convert, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, decoded string")
