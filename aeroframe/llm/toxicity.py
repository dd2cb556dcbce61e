"""Toxicity scores from a linear classifier over character runs.

A text's features are the character runs of five and seven that it holds, letter
case folded. Each feature is scaled by its naive Bayes log-count ratio (how much
more often toxic texts have it than others), and a logistic regression is fitted
on the scaled features. Nothing but the text enters a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroframe.llm.tokenizer_spec import sums

RUNS = (5, 7)
FEATURE_BITS = 20
SAMPLE_PER_CLASS = 1000
FEWEST_TEXTS = 5
BLOCK_TEXTS = 50
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.uint64(32)


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the numbers of its distinct character runs; none for NULL and empty texts."""
    place = np.zeros(1 << FEATURE_BITS, np.int64)
    for text in pc.utf8_lower(pc.fill_null(texts, "")).to_pylist():
        letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        # Every kind of white space marks the edge of a word alike, also at the ends.
        letters = np.concatenate([[_SPACE], np.where(letters < _SPACE, _SPACE, letters), [_SPACE]])
        hashed, found = letters, [letters[:0]]
        for length in range(2, max(RUNS) + 1):
            hashed = hashed[:-1] * _ODD + letters[length - 1 :]
            if length in RUNS:
                found.append((hashed * _ODD) >> np.uint64(64 - FEATURE_BITS))
        all_runs = np.concatenate(found).astype(np.int64)
        # Of equal numbers, only the one written last finds itself again.
        order = np.arange(len(all_runs))
        place[all_runs] = order
        yield all_runs[place[all_runs] == order]


@dataclass
class ToxicityModel:
    """One weight per feature and an intercept: a few megabytes whatever the corpus."""

    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        total = np.fromiter((self.weights[found].sum() for found in features(texts)), np.float64, len(texts))
        return 1 / (1 + np.exp(-np.clip(total + self.intercept, -500, 500)))


def _fit(rows: list[np.ndarray], toxic: np.ndarray, share: float, steps: int = 60, penalty: float = 3e-3) -> ToxicityModel:
    """Fits the scaled logistic regression by Adam; ``share`` is the share of toxic texts outside the sample.

    ``rows`` is emptied once it has been read, as it takes much of the memory.
    """
    size = 1 << FEATURE_BITS
    held = np.zeros((2, size))
    for row, side in zip(rows, toxic.astype(int), strict=True):
        held[side, row] += 1
    ratio = np.log((held[1] + 1) / (toxic.sum() + 2)) - np.log((held[0] + 1) / ((~toxic).sum() + 2))
    # A run that only a few texts hold says nothing about others.
    ratio[held[0] + held[1] < FEWEST_TEXTS] = 0
    kept = np.flatnonzero(ratio)
    number = np.zeros(size, np.int32)
    number[kept] = np.arange(len(kept))
    # Texts are taken in blocks, so that no step holds a value for every feature of every text.
    blocks = []
    for begin in range(0, len(rows), BLOCK_TEXTS):
        used = [number[row[ratio[row] != 0]] for row in rows[begin : begin + BLOCK_TEXTS]]
        blocks.append((slice(begin, begin + len(used)), np.concatenate(used), np.fromiter(map(len, used), np.int64, len(used))))
    rows.clear()
    ratio, size = ratio[kept], len(kept)
    importance = np.where(toxic, share / toxic.mean(), (1 - share) / (1 - toxic.mean())) / len(toxic)
    # The last place holds the intercept.
    weights = np.append(np.zeros(size), np.log(share / (1 - share)))
    rate = np.append(np.full(size, 0.01), 0.1)
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        slope = np.append(penalty * weights[:-1], 0.0)
        for texts, flat, lengths in blocks:
            scale = ratio[flat]
            total = sums(weights[flat] * scale, lengths) + weights[-1]
            error = importance[texts] * (1 / (1 + np.exp(-np.clip(total, -500, 500))) - toxic[texts])
            slope[:-1] += np.bincount(flat, np.repeat(error, lengths) * scale, size)
            slope[-1] += error.sum()
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    scaled = np.zeros(1 << FEATURE_BITS, np.float32)
    scaled[kept] = weights[:-1] * ratio
    return ToxicityModel(scaled, float(weights[-1]))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_per_class: int = SAMPLE_PER_CLASS,
) -> ToxicityModel:
    """Fits a model on at most ``sample_per_class`` labelled texts of each class, chosen by a hash of their id.

    ``labels`` has one row per labelled id with 1 for toxic and 0 for others;
    NULL labels and ids are passed over. Of texts that share an id the first in
    order is used, and an id with both labels counts as toxic. Without texts of both classes every
    text scores the share of toxic labels, or 0 if there are none.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    known = known.where("id IS NOT NULL AND label IN (0, 1)")
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    share = counts.get(1, 0) / max(sum(counts.values()), 1)
    order = F.xxhash64("id", F.lit("toxicity sample"))
    sample = [known.where(F.col("label") == label).orderBy(order, "id").limit(sample_per_class) for label in (0, 1)]
    chosen = sample[0].unionByName(sample[1]).groupBy("id").agg(F.max("label").alias("label"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    texts = texts.groupBy("id", "label").agg(F.min("text").alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [row.astype("<i4").tobytes() for row in features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(found, pa.binary())], ["id", "label", "found"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, toxic = [], []
        for batch in batches:
            found += [np.frombuffer(row.as_buffer(), "<i4") for row in batch.column("found")]
            toxic += batch.column("label").to_pylist()
        if len(set(toxic)) == 2:
            model = _fit(found, np.array(toxic, dtype=bool), share)
            yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "intercept": [model.intercept]})

    # The sample is small, so one task fits the model; only the model itself reaches the driver.
    kind = texts.schema["id"].dataType.simpleString()
    sampled = texts.select("id", "label", "text").mapInArrow(extract, f"id {kind}, label int, found binary")
    fitted = sampled.repartition(1).sortWithinPartitions("id").mapInArrow(fit, "weights binary, intercept double").collect()
    if not fitted:
        odds = np.log(share / (1 - share)) if 0 < share < 1 else (500.0 if share else -500.0)
        return ToxicityModel(np.zeros(1 << FEATURE_BITS, np.float32), float(odds))
    return ToxicityModel(np.frombuffer(fitted[0]["weights"], np.float32), fitted[0]["intercept"])


def toxicity_score(docs: DataFrame, text: Column | str, model: ToxicityModel) -> Column:
    """The chance, from 0 to 1, that ``text`` of ``docs`` is toxic; NULL scores as an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(shared.value.score(texts))

    return score(text)
