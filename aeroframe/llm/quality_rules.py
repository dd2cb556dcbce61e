"""Quality rules whose thresholds follow the corpus, per language and source.

Fixed lower limits (``base_failed``) catch texts that are too short or mostly
repeated. All other limits come from quantile sketches of each group: a text is
kept if its measures lie within the usual range of its language and source. As
a source may hold much junk, a range is measured from the half of the texts on the
other side of the median, and is never wider than that of the whole language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroframe.llm import words
from aeroframe.operators.tables import materialize

SYMBOLS = words.byte_set(b"#*$%&|<>")
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Measure: (expression over the counts, lower side checked, slack). The slack is
# what a measure may differ from its group's median in any case, so that a
# group of very uniform texts does not reject a text for one odd character.
# Measures without a lower side are shares, which are comparable across languages.
MEASURES = {
    "word_length": ("word_chars / n_words", True, 1.5),
    "symbol_share": ("n_symbols / n_words", False, 0.1),
    "repeat_share": ("n_repeat_words / n_words", False, 0.3),
}
# How many times the distance from the median to a quartile a measure may lie beyond the median.
SPREADS = 9.0


def count_measures(texts: pa.Array) -> list[np.ndarray]:
    """Per text: words, code points in words, symbols, repeated lines, and words in repeated three-word runs."""
    out: list[list[np.ndarray]] = [[] for _ in _COUNTS]
    for block in words.blocks(texts):
        found = words.pieces(block)
        hashed = words.hashes(block, found)
        ends = np.append(block.begins, len(block.data))

        def per_text(flags: np.ndarray, ends: np.ndarray = ends) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[ends])

        # Bytes 80 to BF continue a character that an earlier byte began.
        letters = ~words.SPACES[block.data] & ((block.data & 0xC0) != 0x80)

        lines = words.lines(block)
        filled = np.searchsorted(found.starts, lines.ends) > np.searchsorted(found.starts, lines.starts)
        same = words.hashes(block, lines)[filled]
        owner = lines.text_of()[filled]
        first = np.unique(words.mix(same + words.mix(owner.astype(np.uint64))), return_index=True)[1]
        repeated_lines = np.bincount(owner, minlength=block.texts) - np.bincount(owner[first], minlength=block.texts)

        runs, begin = words.windows(hashed, found.bounds, 3)
        owner = found.text_of()
        runs = words.mix(runs + words.mix(owner[begin].astype(np.uint64)))
        order = np.argsort(runs)
        equal = runs[order][1:] == runs[order][:-1]
        twice = begin[order[np.flatnonzero(np.append(equal, False) | np.insert(equal, 0, False))]] if len(runs) else begin
        covered = np.zeros(len(hashed), dtype=bool)
        for step in range(3):
            covered[twice + step] = True
        repeated_words = np.bincount(owner[covered], minlength=block.texts)

        values = [found.per_text, per_text(letters), per_text(SYMBOLS[block.data]), repeated_lines, repeated_words]
        for column, value in zip(out, values, strict=True):
            column.append(value)
    return [np.concatenate(column).astype(np.int64) if column else np.zeros(0, np.int64) for column in out]


def text_measures(text: Column | str) -> Column:
    """A struct of the counts of ``count_measures``; all 0 for NULL."""

    @F.arrow_udf(", ".join(f"{name} bigint" for name in _COUNTS))
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.StructArray.from_arrays([pa.array(c) for c in count_measures(texts)], _COUNTS)

    return measure(text)


def _limits(measured: DataFrame, groups: list[str]) -> DataFrame:
    """Per group, the lowest and highest value allowed of each measure, from mergeable quantile sketches.

    The sketches of the groups are merged into those of wider groups, by all but
    the last column and so on up to the whole corpus, whose limits hold too.
    """
    sketches = measured.where("NOT base_failed").groupBy(*groups).agg(
        *[F.kll_sketch_agg_double(F.expr(f"CAST({value} AS DOUBLE)")).alias(name) for name, (value, _, _) in MEASURES.items()]
    )
    sketches = materialize(sketches, "quality-sketches")
    limits = sketches.select(*groups)
    allowed = {name: (F.lit(float("-inf")), F.lit(float("inf"))) for name in MEASURES}
    for depth in range(len(groups) + 1):
        keys = [f"wide_{depth}_{group}" for group in groups[:depth]]
        wide = sketches.groupBy(*[F.col(group).alias(key) for group, key in zip(groups[:depth], keys, strict=True)])
        wide = wide.agg(*[F.kll_merge_agg_double(name).alias(name) for name in MEASURES])
        ranges = []
        for name, (_, lower, slack) in MEASURES.items():
            # The length of words differs too much between languages for a limit of the whole corpus.
            if lower and groups and not depth:
                continue
            low, middle, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.5, 0.75))
            least = middle - SPREADS * (high - middle) - slack if lower else F.lit(float("-inf"))
            most = middle + SPREADS * (middle - low) + slack
            ranges.append(F.struct(least.alias("least"), middle.alias("middle"), most.alias("most")).alias(f"{name}_{depth}"))
            own, (bottom, top) = F.col(f"{name}_{depth}"), allowed[name]
            # A group that is itself unusual, as one of mostly junk, says nothing about its better texts.
            usual = own["middle"].between(bottom, top)
            allowed[name] = (
                F.when(usual, F.greatest(bottom, own["least"])).otherwise(bottom),
                F.when(usual, F.least(top, own["most"])).otherwise(top),
            )
        same = F.lit(True)
        for group, key in zip(groups[:depth], keys, strict=True):
            same = same & F.col(group).eqNullSafe(F.col(key))
        limits = limits.join(wide.select(*keys, *ranges), same)
    columns = [side.alias(f"{name}_{end}") for name, sides in allowed.items() for side, end in zip(sides, ("min", "max"), strict=True)]
    return limits.select(*groups, *columns)


def quality_verdicts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", groups: tuple[str, ...] = ("lang", "source")
) -> DataFrame:
    """(id, counts, base_failed, kept) for every row of ``docs``.

    ``base_failed`` marks texts of fewer than 50 words and texts with more than
    half of their words in repeated three-word runs. The other texts set the
    limits of their group and are kept within them. ``groups`` goes from the
    widest column to the narrowest. NULL counts as an empty text, and NULL group
    values form a group.
    """
    keys = [f"group_{i}" for i in range(len(groups))]
    named = [F.col(group).alias(key) for group, key in zip(groups, keys, strict=True)]
    measured = docs.select(F.col(id_col).alias("id"), *named, text_measures(F.col(text_col)).alias("m"))
    measured = measured.select("id", *keys, "m.*").withColumn(
        "base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    )
    measured = materialize(measured, "measures")
    limits = _limits(measured, keys)
    inside = F.lit(True)
    for name, (value, _, _) in MEASURES.items():
        inside = inside & F.expr(f"{value} BETWEEN {name}_min AND {name}_max")
    same = F.lit(True)
    for key in keys:
        same = same & measured[key].eqNullSafe(limits[key])
    kept = F.when(F.col("base_failed"), F.lit(False)).otherwise(F.coalesce(inside, F.lit(False)))
    return measured.join(limits, same, "left").select("id", *_COUNTS, "base_failed", kept.alias("kept"))
