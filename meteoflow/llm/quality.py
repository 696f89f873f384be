"""Text quality by a sparse ensemble of rules over a text's statistics.

Shallow trees propose rules: every path from a root is a conjunction of bounds on
statistics such as the share of capitals. A logistic regression with an L1 penalty
keeps the few rules that matter. What remains is a plain Spark expression over the
statistics, which can be read and checked.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.textbatch import byte_table, text_slices

#: Labelled texts of each class that the rules are learned from, at most.
SAMPLE = 4000


class Rule(NamedTuple):
    """All bounds must hold: (statistic, whether it must exceed the value, value)."""

    bounds: tuple[tuple[str, bool, float], ...]

    def column(self, stats: str) -> Column:
        holds = F.lit(True)
        for name, above, value in self.bounds:
            stat = F.col(f"{stats}.{name}")
            holds &= (stat > value) if above else (stat <= value)
        return holds


class QualityModel(NamedTuple):
    """Weight of each rule that holds, added to the offset, gives the log odds of good quality."""

    rules: list[tuple[Rule, float]]
    offset: float


_STATISTICS = ["log_length", "word_length", "line_words", "capitals", "digits", "punctuation", "symbols"]
_CAPITALS = byte_table((65, 90))
_DIGITS = byte_table((48, 57))
_PUNCTUATION = byte_table(*((ord(x), ord(x)) for x in ".,;:?'\"()-"))
_SYMBOLS = byte_table((33, 33), (35, 38), (42, 43), (47, 47), (60, 62), (64, 64), (91, 96), (123, 126))


def text_statistics(text: Column) -> Column:
    """A struct of simple statistics of a whole text, counted in UTF-8 bytes.

    Length as a logarithm, bytes per word, words per line, and the shares of
    capitals, digits, punctuation and other symbols. NULL counts as empty; an
    empty text has one empty word on one line, and its shares are 0.
    """

    @F.arrow_udf(", ".join(f"{name} double" for name in _STATISTICS))
    def count(texts: pa.Array) -> pa.Array:
        found = [np.zeros((len(_STATISTICS), 0))]
        for part in text_slices(texts):
            sizes = np.diff(part.bounds)
            share = lambda table: np.diff(np.concatenate(([0], np.cumsum(table[part.data])))[part.bounds])
            words, lines = 1 + share(byte_table((32, 32))), 1 + share(byte_table((10, 10)))
            shares = [share(table) / np.maximum(sizes, 1) for table in (_CAPITALS, _DIGITS, _PUNCTUATION, _SYMBOLS)]
            found.append(np.stack([np.log1p(sizes), sizes / words, words / lines, *shares]))
        return pa.StructArray.from_arrays([pa.array(row) for row in np.concatenate(found, axis=1)], names=_STATISTICS)

    return count(text)


def _paths(tree: str, names: list[str]) -> set[Rule]:
    """The rule of every node below the root, from a tree's printed form."""
    found, above = set(), []
    for line in tree.splitlines():
        if step := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(step[1])
            above = [(d, bound) for d, bound in above if d < depth]
            above.append((depth, (names[int(step[2])], step[3] == ">", float(step[4]))))
            found.add(Rule(tuple(sorted({bound for _, bound in above}))))
    return found


def train_quality(texts: DataFrame, *, text: str = "text", label: str = "label", trees: int = 20, depth: int = 3, penalty: float = 0.002) -> QualityModel:
    """Learn from labelled texts (1 good, 0 bad), a bounded sample such as `labelled_sample` gives.

    Rows without a label are left out. With one class alone, no rule is learned
    and the score only tells which class it was; without any row it is one half.
    """
    spark = texts.sparkSession
    stats = texts.where(F.col(label).isin(0, 1)).select(text_statistics(F.col(text)).alias("stats"), F.col(label).cast("double").alias("label"))
    names = _STATISTICS
    known = sorted(stats.collect(), key=tuple)
    classes = {row.label for row in known}
    if len(classes) < 2:
        return QualityModel([], {1.0: 5.0, 0.0: -5.0}[classes.pop()] if classes else 0.0)
    # A few thousand short rows: two tasks fit them faster than many would.
    stats = spark.createDataFrame(known, stats.schema).coalesce(2).cache()
    rows = stats.select("label", "stats", array_to_vector(F.array(*(f"stats.{n}" for n in names))).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=7).fit(rows)
    rules = sorted(set().union(*(_paths(tree.toDebugString, names) for tree in forest.trees)))
    held = rows.select("label", array_to_vector(F.array(*(rule.column("stats").cast("double") for rule in rules))).alias("features"))
    fitted = LogisticRegression(regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=60).fit(held)
    stats.unpersist()
    return QualityModel([(rule, float(w)) for rule, w in zip(rules, fitted.coefficients) if abs(w) > 1e-6], float(fitted.intercept))


def labelled_sample(docs: DataFrame, labels: DataFrame, *, id: str, text: str, label: str, most: int = SAMPLE) -> DataFrame:
    """`text` and `label` of up to `most` rows of each class, chosen by a hash of their ids."""
    known = labels.where(F.col(label).isin(0, 1) & F.col(id).isNotNull()).groupBy(id).agg(F.max(label).alias("label"))
    chosen = [known.where(F.col("label") == value).orderBy(F.xxhash64(id), id).limit(most) for value in (0, 1)]
    return docs.select(id, F.col(text).alias("text")).join(F.broadcast(chosen[0].union(chosen[1])), id).select("text", "label")


def score_quality(docs: DataFrame, model: QualityModel, *, text: str = "text", into: str = "quality") -> DataFrame:
    """The rows of `docs` with the chance (0 to 1) that each whole text is of good quality in column `into`.

    NULL counts as an empty text, whose statistics are all those of no characters.
    A column of the same name is replaced.
    """
    stats = "_text_statistics"
    odds = F.lit(model.offset)
    for rule, weight in model.rules:
        odds += F.when(rule.column(stats), weight).otherwise(0.0)
    return docs.withColumn(stats, text_statistics(F.col(text))).withColumn(into, 1 / (1 + F.exp(-odds))).drop(stats)
