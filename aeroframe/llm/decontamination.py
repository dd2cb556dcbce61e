"""Finds benchmark items inside training texts.

The test items form a small inverted index with BM25 weights, sent to every
task. Each training text is read in overlapping passages, and every passage is
a query. As in block-max WAND, most items are passed over by a bound: for every
block of items, the highest weights of the passage's words, summed over the
heaviest words of the items only, plus the little that all other words can add.
Exact scores are summed within the blocks that can reach the threshold, and all
items above it are then checked for shared word runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroframe.llm import words
from aeroframe.llm.tokenizer_spec import gather
from aeroframe.operators.tables import materialize

K1, B = 1.2, 0.75
BLOCK_ITEMS = 2
HEAVY_SHARE = 0.8
SHORTEST_PASSAGE = 32
RUN_WORDS = 5
ITEMS_PER_PASS = 20_000


def _hashed(texts: list[str | None]) -> list[np.ndarray]:
    out = []
    for block in words.blocks(pa.array(texts, pa.string()), lower=True):
        found = words.pieces(block, words.NOT_ALPHANUMERIC)
        out += np.split(words.hashes(block, found), found.bounds[1:-1])
    return out


def _runs(hashed: np.ndarray, size: int) -> np.ndarray:
    return words.windows(hashed, np.array([0, len(hashed)]), size)[0]


def _overlap(part: np.ndarray, passage: np.ndarray) -> float:
    """The share of a part's word runs that the passage has; 1 for an empty part."""
    size = min(RUN_WORDS, len(part))
    return float(np.isin(_runs(part, size), _runs(passage, size)).mean()) if size else 1.0


@dataclass
class ItemStatistics:
    """What BM25 weights need to know of all test items; ``terms`` are sorted and ``spread`` counts the items of each."""

    items: int
    mean_length: float
    longest: int
    terms: np.ndarray
    spread: np.ndarray


def _item_words(items: DataFrame) -> DataFrame:
    """(part, length, terms) of every row of ``items`` (part, question, answer) whose question has words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            questions, answers = (_hashed(batch.column(i).to_pylist()) for i in (1, 2))
            used = [i for i, question in enumerate(questions) if len(question)]
            whole = [np.concatenate([questions[i], answers[i]]) for i in used]
            columns = [batch.column(0).take(pa.array(used, pa.int64())), pa.array(map(len, whole), pa.int64())]
            columns.append(pa.array([np.unique(item).view(np.int64) for item in whole], pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(columns, ["part", "length", "terms"])

    return items.select("part", "question", "answer").mapInArrow(count, "part int, length bigint, terms array<bigint>")


class ItemIndex:
    """BM25 weights of test items, scaled so that an item scores 1 against itself."""

    def __init__(self, questions: list[str | None], answers: list[str | None], threshold: float, known: ItemStatistics):
        self.threshold = threshold
        self.questions, self.answers = _hashed(questions), _hashed(answers)
        whole = [np.concatenate(pair) for pair in zip(self.questions, self.answers, strict=True)]
        lengths = np.fromiter(map(len, whole), np.int64, len(whole))
        self.stride = max(SHORTEST_PASSAGE, known.longest)
        self.blocks = -(-len(whole) // BLOCK_ITEMS)
        item = np.repeat(np.arange(len(whole)), lengths)
        self.terms, term = np.unique(np.concatenate([*whole, np.zeros(0, np.uint64)]), return_inverse=True)
        pair, count = np.unique(term * max(len(whole), 1) + item, return_counts=True)
        term, item = np.divmod(pair, max(len(whole), 1))
        spread = known.spread[np.searchsorted(known.terms, self.terms)]
        rarity = np.log1p((known.items - spread + 0.5) / (spread + 0.5))[term]
        weight = rarity * count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[item] / max(known.mean_length, 1)))
        self.item, self.weight = item, weight / np.bincount(item, weight, len(whole))[item]
        self.starts = np.searchsorted(term, np.arange(len(self.terms) + 1))
        # An item's heaviest words, up to a share of its weight, decide which blocks to look at.
        order = np.lexsort((-self.weight, item))
        total = np.cumsum(self.weight[order]) - self.weight[order]
        total -= total[np.searchsorted(item[order], np.arange(len(whole)))][item[order]]
        # The rest weighs less than the threshold, so a block without a heavy word cannot hold a leaked item.
        heavy = np.sort(order[total < max(HEAVY_SHARE, 1 - threshold / 2)])
        light = 1 - np.bincount(item[heavy], self.weight[heavy], len(whole))
        self.needed = threshold - np.array([light[at : at + BLOCK_ITEMS].max() for at in range(0, len(whole), BLOCK_ITEMS)])
        block, inverse = np.unique(term[heavy] * max(self.blocks, 1) + item[heavy] // BLOCK_ITEMS, return_inverse=True)
        self.block_weight = np.zeros(len(block))
        np.maximum.at(self.block_weight, inverse, self.weight[heavy])
        block_term, self.block = np.divmod(block, max(self.blocks, 1))
        self.block_starts = np.searchsorted(block_term, np.arange(len(self.terms) + 1))

    def search(self, hashed: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, float, np.ndarray]]:
        """(text, item, score, words of the passage) for all passages and items that reach the threshold."""
        if not len(self.terms) or not len(hashed):
            return
        steps = -(-np.diff(bounds) // self.stride)
        first_step = np.cumsum(steps) - steps
        place = np.minimum(np.searchsorted(self.terms, hashed), len(self.terms) - 1)
        at = np.flatnonzero(self.terms[place] == hashed)
        term = place[at]
        text = np.searchsorted(bounds, at, side="right") - 1
        step = first_step[text] + (at - bounds[text]) // self.stride

        counts = np.diff(self.block_starts)[term]
        where = gather(np.arange(len(self.block)), self.block_starts[term], counts)
        cell = np.repeat(step, counts) * self.blocks + self.block[where]
        # Only cells that a heavy word touches are kept. A passage is a step and the one after it; if that is in
        # another text, the bound is merely too high.
        cell, inverse = np.unique(cell, return_inverse=True)
        weight = np.append(np.bincount(inverse, self.block_weight[where], len(cell)), 0.0)
        cells = np.union1d(cell, cell[cell >= self.blocks] - self.blocks)

        def weight_of(wanted: np.ndarray) -> np.ndarray:
            place = np.searchsorted(cell, wanted)
            return weight[np.where(np.append(cell, -1)[place] == wanted, place, len(cell))]

        passages, blocks = np.divmod(cells, self.blocks)
        found = weight_of(cells) + weight_of(cells + self.blocks) >= self.needed[blocks]
        passages, blocks = passages[found], blocks[found]
        owner = np.searchsorted(first_step, passages, side="right") - 1
        for passage, block, text in zip(passages.tolist(), blocks.tolist(), owner.tolist(), strict=True):
            begin = bounds[text] + (passage - first_step[text]) * self.stride
            end = min(begin + 2 * self.stride, bounds[text + 1])
            held = np.unique(term[np.searchsorted(at, begin) : np.searchsorted(at, end)])
            where = gather(np.arange(len(self.item)), self.starts[held], np.diff(self.starts)[held])
            where = where[self.item[where] // BLOCK_ITEMS == block]
            scores = np.bincount(self.item[where] % BLOCK_ITEMS, self.weight[where])
            for item in np.flatnonzero(scores >= self.threshold).tolist():
                yield text, block * BLOCK_ITEMS + item, float(scores[item]), hashed[begin:end]


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.5,
    overlap: float = 0.5,
    items_per_pass: int = ITEMS_PER_PASS,
) -> DataFrame:
    """(id, item_id, score, question_overlap, answer_overlap): the test items found in each text, each once.

    ``items`` has the columns item_id, question and answer; an item without an
    answer is judged by its question alone. An item is found where a passage
    shares at least ``overlap`` of the five-word runs of its question and of
    its answer. A text that is NULL or empty has none, and neither has an item
    without words. The index of one pass holds at most ``items_per_pass``
    items; more items take more passes over the texts, with the same scores.
    """
    passes = max(1, -(-items.count() // items_per_pass))
    part = F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(passes)).cast("int")
    parts = items.select(part.alias("part"), "item_id", "question", "answer").distinct()
    item_words = materialize(_item_words(parts), "item-words")
    total = item_words.agg(F.count(F.lit(1)), F.avg("length"), F.max("length")).first()
    listed = item_words.select("part", F.explode("terms").alias("term"))
    spread = materialize(listed.groupBy("term").agg(F.count(F.lit(1)).alias("spread")), "item-word-counts")
    out = []
    item_kind = items.select("item_id").limit(0).toArrow().schema.field(0).type
    kinds = f"id {docs.schema[id_col].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}"
    for number in range(passes):
        rows = items.where(part == number).select("item_id", "question", "answer").distinct().collect()
        rows = [row for row in rows if any(len(h) for h in _hashed([row["question"]]))]
        names = [row["item_id"] for row in rows]
        own = spread.join(listed.where(F.col("part") == number), "term", "left_semi").toArrow()
        terms = own["term"].to_numpy().view(np.uint64)
        order = np.argsort(terms)
        known = ItemStatistics(total[0], total[1] or 0.0, total[2] or 0, terms[order], own["spread"].to_numpy()[order])
        index = docs.sparkSession.sparkContext.broadcast(
            ItemIndex([row["question"] for row in rows], [row["answer"] for row in rows], threshold, known)
        )

        def search(batches: Iterator[pa.RecordBatch], index=index, names=names) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                best: dict[tuple[int, int], tuple[float, float, float]] = {}
                for block in words.blocks(batch.column(1), lower=True):
                    found = words.pieces(block, words.NOT_ALPHANUMERIC)
                    hashed = words.hashes(block, found)
                    for text, item, score, passage in index.value.search(hashed, found.bounds):
                        shares = (_overlap(index.value.questions[item], passage), _overlap(index.value.answers[item], passage))
                        if min(shares) >= overlap:
                            key = (block.first + text, item)
                            best[key] = max(best.get(key, (0.0, 0.0, 0.0)), (score, *shares))
                texts = pa.array([text for text, _ in best], pa.int64())
                columns = [batch.column(0).take(texts), pa.array([names[item] for _, item in best], item_kind)]
                columns += [pa.array([values[i] for values in best.values()], pa.float64()) for i in range(3)]
                if best:
                    yield pa.RecordBatch.from_arrays(columns, ["id", "item_id", "score", "question_overlap", "answer_overlap"])

        out.append(
            docs.select(id_col, text_col).mapInArrow(
                search, f"{kinds}, score double, question_overlap double, answer_overlap double"
            )
        )
    return reduce(DataFrame.unionByName, out)
