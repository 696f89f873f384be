"""Toxicity by a string-kernel support vector machine.

Two stretches of text are alike when they share four letters in the same order,
gaps allowed: each such gram counts `DECAY` to the power of the letters it spans, so
`id-iot` and `idioot` stay close to `idiot`. The kernel is approximated from
landmarks (words that mark labelled texts), which leaves a linear machine over the
landmarks. Its decision for a stretch is then a sum of one weight per gram, so a
text is scored by table look-ups over its bytes, and a text is as toxic as its most
toxic stretch.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.textbatch import text_slices

#: Letters that a gram may span, gaps included, and what each of them costs.
SPAN, DECAY = 6, 0.8
#: Start positions that make up a stretch.
STRETCH = 8
#: Labelled texts of each class that the machine learns from, at most.
SAMPLE = 2500
LANDMARKS = 160

#: Bytes as 5-bit letters: a-z in either case, four classes of bytes beyond ASCII,
#: white space, and 0 for all others, which only ever fill gaps.
_SPACE = 31
_LETTER = np.zeros(256, dtype=np.int32)
_LETTER[97:123] = _LETTER[65:91] = np.arange(1, 27)
_LETTER[128:] = 27 + np.arange(128) % 4
_LETTER[[9, 10, 11, 12, 13, 32]] = _SPACE
_GRAMS = 1 << 20
_PLACES = list(combinations(range(1, SPAN), 3))


class ToxicityModel(NamedTuple):
    """A weight for each gram of four letters, and the logistic curve over a text's highest stretch."""

    weights: np.ndarray
    slope: float
    offset: float


def _letters(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts with a space before and room after each; where each begins."""
    room = SPAN + STRETCH
    lengths = np.diff(bounds)
    firsts = bounds[:-1] + room * np.arange(1, len(bounds)) - 1
    letters = np.zeros(len(data) + room * (len(bounds) + 1), dtype=np.int32)
    letters[np.arange(len(data)) + np.repeat(firsts + 1 - bounds[:-1], lengths)] = _LETTER[data]
    letters[firsts] = _SPACE
    return letters, firsts


def _grams(letters: np.ndarray):
    """For each way to place four letters: its decay, and the four that begin at each position."""
    size = len(letters) - SPAN
    first = letters[:size] << 15
    for a, b, c in _PLACES:
        yield DECAY ** (c + 1), first | letters[a : a + size] << 10 | letters[b : b + size] << 5 | letters[c : c + size]


def _stretches(letters: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The machine's decision for the stretch that begins at each position."""
    total = np.zeros(len(letters) + 1, dtype=np.float64)
    by_decay: dict[float, np.ndarray] = {}
    for decay, gram in _grams(letters):
        found = weights[gram]
        by_decay[decay] = by_decay[decay] + found if decay in by_decay else found
    single = sum(np.float32(decay) * found for decay, found in by_decay.items())
    np.cumsum(single, out=total[1 : len(single) + 1])
    total[len(single) + 1 :] = total[len(single)]
    return total[STRETCH:] - total[:-STRETCH]


def _highest(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The highest stretch of each text."""
    found = [np.zeros(0)]
    for part in text_slices(texts):
        letters, firsts = _letters(part.data, part.bounds)
        found.append(np.maximum.reduceat(_stretches(letters, weights), firsts))
    return np.concatenate(found)


def _sums(letters: np.ndarray, starts: np.ndarray, rows: np.ndarray, row: np.ndarray) -> np.ndarray:
    """The decayed sum of `rows[row[gram]]` over all grams in the stretches that begin at `starts`."""
    total = np.zeros((len(starts), rows.shape[1]), dtype=np.float32)
    for decay, gram in _grams(letters):
        for step in range(STRETCH):
            total += np.float32(decay) * rows[row[gram[starts + step]]]
    return total


def _marks(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The grams in any of the words, and each word's decayed counts of them as a unit vector.

    A word includes the space before it, so that its beginning counts.
    """
    data = [np.frombuffer(word.encode(), np.uint8) for word in words]
    letters, starts = _letters(np.concatenate(data), np.cumsum([0, *map(len, data)]))
    owner = np.searchsorted(starts, np.arange(len(letters) - SPAN), side="right") - 1
    found = []
    for decay, gram in _grams(letters):
        parts = np.stack([gram >> shift & 31 for shift in (15, 10, 5, 0)])
        whole = parts.all(axis=0) & (parts[1:] != _SPACE).all(axis=0)
        found.append((owner[whole], gram[whole], np.full(whole.sum(), decay)))
    owners, grams, decays = map(np.concatenate, zip(*found))
    used, column = np.unique(grams, return_inverse=True)
    counts = np.zeros((len(words), len(used)))
    np.add.at(counts, (owners, column), decays)
    return used, counts / (np.linalg.norm(counts, axis=1, keepdims=True) + 1e-9)


def _tops(heights: np.ndarray, firsts: np.ndarray, ends: np.ndarray, most: int) -> np.ndarray:
    """The highest stretch in each of up to `most` equal parts of every text, which has its letters before `ends`."""
    cuts = [np.unique(np.linspace(a, b, min(most, b - a) + 1).astype(int)) for a, b in zip(firsts, ends)]
    return np.array([a + int(np.argmax(heights[a:b])) for own in cuts for a, b in zip(own[:-1], own[1:])])


def _parted(letters: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given stretches with a foreign character put in at one of three places."""
    room = letters[starts[:, None] + np.arange(SPAN + STRETCH - 1)]
    altered = np.concatenate([np.insert(room, place, 0, axis=1) for place in (2, 4, 6)])
    return np.append(altered.ravel(), np.zeros(SPAN + STRETCH, np.int32)), np.arange(len(altered)) * altered.shape[1]


def _landmarks(texts: list[str], toxic: np.ndarray) -> dict[str, float]:
    """The words whose share of toxic texts most exceeds that of others, and the most common others.

    Each comes with how far it marks toxic texts; the common ones with 0.
    """
    seen = [Counter(), Counter()]
    for text, label in zip(texts, toxic):
        seen[int(label)].update({re.sub(r"^\W+|\W+$", "", word) for word in text.lower().split()})
    sizes = [max(1, int((~toxic).sum())), max(1, int(toxic.sum()))]
    gain = {word: (n / sizes[1] - seen[0][word] / sizes[0]) / (0.01 + seen[0][word] / sizes[0]) for word, n in seen[1].items() if len(word) > 2}
    marked = sorted(gain, key=lambda word: (-gain[word], word))[: LANDMARKS * 3 // 4]
    common = [word for word, _ in sorted(seen[0].items(), key=lambda x: (-x[1], x[0])) if len(word) > 2]
    return {word: 0.0 for word in common[: LANDMARKS // 4]} | {word: gain[word] for word in marked}


def _machine(toxic: list[np.ndarray], others: list[np.ndarray], ridge: float = 1e-3) -> np.ndarray:
    """Weights (the last one constant) of a linear machine with squared hinge loss, by Newton steps.

    Both classes come in parts and count the same in all. Sums are taken part by
    part, so that no copy of all rows is made.
    """
    shares = [0.5 / max(1, sum(map(len, parts))) for parts in (toxic, others)]
    signed = [(part, 1.0, shares[0]) for part in toxic] + [(part, -1.0, shares[1]) for part in others]
    weights = np.zeros(signed[0][0].shape[1] + 1)
    for _ in range(30):
        slopes, goals = ridge * np.eye(len(weights)), np.zeros(len(weights))
        for part, sign, share in signed:
            active = part[sign * (part @ weights[:-1] + weights[-1]) < 1]
            active = np.hstack((active, np.ones((len(active), 1), dtype=active.dtype)))
            slopes += share * (active.T @ active)
            goals += share * sign * active.sum(axis=0)
        new = np.linalg.solve(slopes, goals)
        if np.allclose(new, weights, atol=1e-9):
            break
        weights = new
    return weights


def _curve(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from values to labels, lightly held back."""
    rows, at = np.stack((values, np.ones(len(values))), axis=1), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ at, -30, 30)))
        slope = rows.T @ (chance - labels) + 0.01 * at
        at -= np.linalg.solve((rows * (chance * (1 - chance))[:, None]).T @ rows + 0.01 * np.eye(2), slope)
    return float(at[0]), float(at[1])


def train_toxicity(texts: list[str], toxic: list[bool], rounds: int = 5) -> ToxicityModel:
    """Learn from whole texts that are labelled as toxic or not.

    Which stretch makes a text toxic isn't labelled. It starts as the one nearest
    to the landmarks and is chosen anew after each round of training. It also counts
    with a foreign character put in, as insults are often disguised. The highest
    stretches of the other texts join the examples against it in every round. With
    one class alone, the score is that class's share.
    """
    labels = np.array(toxic, dtype=bool)
    if labels.all() or not labels.any():
        return ToxicityModel(np.zeros(_GRAMS, np.float32), 0.0, 5.0 if len(labels) and labels.all() else -5.0)
    words = _landmarks(texts, labels)
    used, marks = _marks(list(words))
    values, vectors = np.linalg.eigh(marks @ marks.T)
    kept = values > 1e-4 * values[-1]
    basis = np.zeros((len(used) + 1, kept.sum()), dtype=np.float32)
    basis[:-1] = marks.T @ (vectors[:, kept] / np.sqrt(values[kept]))
    row = np.full(_GRAMS, len(used))
    row[used] = np.arange(len(used))

    weights = np.zeros(_GRAMS, dtype=np.float32)
    weights[used] = (marks * np.array([*words.values()])[:, None]).max(axis=0)
    sample = pa.array(texts, pa.string())
    against = []
    for _ in range(rounds):
        examples = []
        for part in text_slices(sample):
            letters, firsts = _letters(part.data, part.bounds)
            own, heights = labels[part.first : part.first + part.size], _stretches(letters, weights)
            ends = firsts + 1 + np.diff(part.bounds)
            tops, others = _tops(heights, firsts, ends, 1)[own], _tops(heights, firsts, ends, 5)
            others = others[~own[np.searchsorted(firsts, others, side="right") - 1]]
            if len(tops):
                examples += [_sums(letters, tops, basis, row), _sums(*_parted(letters, tops), basis, row)]
            against.append(_sums(letters, others, basis, row))
        solved = _machine(examples, against)
        weights[used] = basis[:-1] @ solved[:-1]
    return ToxicityModel(weights, *_curve(_highest(sample, weights), labels))


def labelled_sample(docs: DataFrame, labels: DataFrame, *, id: str, text: str, label: str, most: int = SAMPLE) -> tuple[list[str], list[bool]]:
    """Up to `most` whole texts of each class, chosen by a hash of their ids."""
    known = labels.where(F.col(label).isin(0, 1) & F.col(id).isNotNull()).groupBy(id).agg(F.max(label).alias("_label"))
    chosen = [known.where(F.col("_label") == value).orderBy(F.xxhash64(id), id).limit(most) for value in (0, 1)]
    rows = docs.select(id, F.coalesce(F.col(text), F.lit("")).alias("_text")).join(F.broadcast(chosen[0].union(chosen[1])), id).collect()
    rows.sort(key=lambda row: row[id])
    return [row["_text"] for row in rows], [row["_label"] == 1 for row in rows]


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text: str = "text", into: str = "toxicity") -> DataFrame:
    """The rows of `docs` with the chance (0 to 1) that each whole text is toxic in column `into`.

    NULL counts as an empty text, which holds no gram and scores as a text
    without any sign of toxicity. A column of the same name is replaced.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        heights = _highest(texts, model.weights)
        return pa.array(1 / (1 + np.exp(-np.clip(model.slope * heights + model.offset, -30, 30))))

    return docs.withColumn(into, score(F.col(text)))
