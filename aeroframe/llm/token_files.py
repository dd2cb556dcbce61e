"""Token ids of a corpus as flat binary files that training jobs map into memory.

One folder holds, per file number, ``NAME.ids`` (unsigned little-endian
integers, two bytes each if the vocabulary allows, else four), ``NAME.offsets``
(unsigned 64-bit: where each document begins within the file, and the end) and
``NAME.docs`` (signed 64-bit document ids). The Parquet table ``manifest``
lists the files in order, with the tokens in all files before each. Documents
are in ascending id order throughout.

A task writes under a name of its own and reports it; only reported files enter
the manifest, so a repeated or lost task leaves nothing that a reader sees.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeroframe.llm.binary_files import open_numbers, open_store
from aeroframe.llm.bpe_codec import split_words, text_slices
from aeroframe.llm.tokenizer_spec import WordTable, gather, sums, tokenizer_spec

_FILES = "part int, name string, documents bigint, tokens bigint"
# The library takes new words in lines of this many, which costs half as much as each word alone.
LINE_WORDS = 64
# The library's result for a word takes up to a kilobyte, so only this many are held at once.
ENCODED_WORDS = 1 << 14
# The marks behind a word's last letter. An apostrophe can belong to the letters around it, and a capital I with a dot
# is lowered to more than a letter, so neither is parted.
MARKS_BEHIND = r"([A-Za-zÀ-ÖØ-öø-įı-ɏ])([!-&(-/:-@\[-`{-~]+)$"


class LibraryEncoder:
    """Encodes texts with the tokenizer's library, each distinct word once where white space is dropped.

    Where the tokenizer parts marks from words, a word is encoded once whatever marks stand behind it.
    """

    def __init__(self, tokenizer: str):
        self.spec = tokenizer_spec(tokenizer)
        self.parts_marks = self.spec.parts_marks()
        self.table = WordTable(self._encode_words) if self.spec.drops_spaces() else None

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words, number of ids of each), encoded in lines; a token's place in its line tells its word."""
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for begin in range(0, len(words), ENCODED_WORDS):
            some = words[begin : begin + ENCODED_WORDS]
            lines = [some[i : i + LINE_WORDS] for i in range(0, len(some), LINE_WORDS)]
            found = self.spec.library.encode_batch([" ".join(line) for line in lines], add_special_tokens=False)
            for line, encoding in zip(lines, found, strict=True):
                ids.append(np.array(encoding.ids, np.uint32))
                ends = np.cumsum(np.fromiter(map(len, line), np.int64, len(line)) + 1)
                places = np.fromiter((start for start, _ in encoding.offsets), np.int64, len(encoding))
                sizes.append(np.bincount(np.searchsorted(ends, places, side="right"), minlength=len(line)))
        return np.concatenate(ids), np.concatenate(sizes)

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        rows = [np.array(found.ids, np.uint32) for found in self.spec.library.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.uint32), *rows]), np.fromiter(map(len, rows), np.int64, len(rows))

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, end to end; number of ids of each text) of consecutive parts of ``texts``, so that few ids are held at once."""
        for part in text_slices(texts):
            yield self._encode_texts(part)

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.fill_null(texts, "")
        if self.table is None:
            return self._encode_whole(texts.to_pylist())
        if any(pc.any(pc.match_substring(texts, special, ignore_case=True)).as_py() for special in self.spec.special):
            rows = texts.cast(pa.binary()).to_pylist()
            return self.table.encode_texts([word.decode() for word in split_words(row, self.spec)] for row in rows)
        # Arrow finds the distinct words and their parts, so only distinct parts are looked up one by one.
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts) if self.spec.lowers_case() else texts)
        distinct = words.flatten().dictionary_encode()
        spelled = distinct.dictionary
        parts = pc.ascii_split_whitespace(pc.replace_substring_regex(spelled, MARKS_BEHIND, r"\1 \2") if self.parts_marks else spelled)
        named = parts.flatten().dictionary_encode()
        numbers, _ = self.table.look_up([named.dictionary.to_pylist()])
        ids, sizes = self.table.ids_of(numbers[named.indices.to_numpy()], pc.list_value_length(parts).to_numpy())
        found, starts = distinct.indices.to_numpy(), np.cumsum(sizes) - sizes
        return gather(ids, starts[found], sizes[found]), sums(sizes[found], pc.list_value_length(words).to_numpy())


@lru_cache(maxsize=2)
def _library_encoder(tokenizer: str) -> LibraryEncoder:
    return LibraryEncoder(tokenizer)


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Writes all texts of ``docs``, each followed by ``end_id``, to the shared folder ``path``; returns the manifest.

    NULL counts as an empty text, which has the end id alone. Rows with equal
    ids stand next to each other in the order of their texts; a NULL id comes
    first and is stored as the smallest 64-bit number.
    """
    width = "<u2" if max(tokenizer_spec(tokenizer).size - 1, end_id) < 1 << 16 else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _library_encoder(tokenizer)
        store, folder = open_store(path)
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}"
        documents = tokens = 0
        with (
            store.open_output_stream(f"{folder}/{name}.ids") as ids_file,
            store.open_output_stream(f"{folder}/{name}.offsets") as offsets_file,
            store.open_output_stream(f"{folder}/{name}.docs") as docs_file,
        ):
            for batch in batches:
                docs_file.write(batch.column("id").to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                for ids, sizes in encoder.encode(batch.column("text")):
                    ids = np.insert(ids, np.cumsum(sizes), end_id)
                    ends = tokens + np.cumsum(sizes + 1)
                    ids_file.write(ids.astype(width).tobytes())
                    offsets_file.write((ends - sizes - 1).astype("<u8").tobytes())
                    documents, tokens = documents + len(sizes), int(ends[-1]) if len(ends) else tokens
            offsets_file.write(np.array([tokens], "<u8").tobytes())
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "name": name, "documents": documents, "tokens": tokens}],
            pa.schema([("part", pa.int32()), ("name", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())]),
        )

    store, folder = open_store(path)
    store.create_dir(folder, recursive=True)
    smallest = F.lit(-(2**63))
    rows = docs.select(F.coalesce(F.col(id_col).cast("bigint"), smallest).alias("id"), F.col(text_col).alias("text"))
    written = rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(write, _FILES)
    written.write.parquet(f"{path}/written")
    # One row per file, so a single window over all of them stays small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = docs.sparkSession.read.parquet(f"{path}/written").where("documents > 0")
    files = files.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    files.withColumn("width", F.lit(width)).write.parquet(f"{path}/manifest")
    return docs.sparkSession.read.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read back from the files.

    ``start`` counts the tokens of all documents before it, and the checksum
    covers the document's ids as little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                name = f"{path}/{file['name']}"
                ids = open_numbers(f"{name}.ids", file["width"])
                offsets = open_numbers(f"{name}.offsets", "<u8").astype(np.int64)
                docs = open_numbers(f"{name}.docs", "<i8")
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                columns = [np.array(docs), offsets[:-1] + file["base"], np.diff(offsets), np.array(sums, np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    files = spark.read.parquet(f"{path}/manifest").repartition(spark.sparkContext.defaultParallelism * 2, "name")
    return files.select("name", "base", "width").mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
