"""Language identification in two steps.

A text's language family is predicted first; then one-versus-one linear
support vector machines tell the languages within that family apart.  Every
machine sees the text as shares of hashed letter trigrams.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.batches import column, map_texts, texts
from keyflow.llm.grams import BUCKETS, LETTERS, TextGrams, collect_shares
from keyflow.llm.samples import text_sample

#: Language families by their members' codes.  A language that is not listed
#: forms a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no is af".split(),
    "romance": "fr es it pt ro ca gl".split(),
    "slavic": "ru uk pl cs sk bg sr hr sl".split(),
}
UNKNOWN = "und"


class Duel(NamedTuple):
    """A linear machine that is positive for ``yes``; weights hold the bias."""

    yes: str
    no: str
    weights: np.ndarray


class LanguageModel(NamedTuple):
    families: dict[str, list[str]]
    between: list[Duel]
    within: dict[str, list[Duel]]


def train_svm(x: np.ndarray, y: np.ndarray, epochs: int = 30, strength: float = 1e-4,
              seed: int = 7) -> np.ndarray:
    """Weights of a linear machine with hinge loss, averaged over stochastic gradient steps.

    ``y`` holds 1 and -1; both classes weigh the same.
    """
    scale = 1 / max(float(np.sqrt((x ** 2).sum(1)).mean()), 1e-9)
    x = np.c_[x * scale, np.full(len(x), 0.1, x.dtype)]
    share = np.where(y > 0, 0.5 / max((y > 0).mean(), 1e-9), 0.5 / max((y < 0).mean(), 1e-9))
    rng, w, mean, step = np.random.default_rng(seed), np.zeros(x.shape[1]), np.zeros(x.shape[1]), 0
    for _ in range(epochs):
        for at in np.array_split(rng.permutation(len(x)), max(len(x) // 32, 1)):
            step += 1
            wrong = at[y[at] * (x[at] @ w) < 1]
            rate = 1 / (strength * (step + 1000))
            w *= 1 - rate * strength
            w += rate * (x[wrong] * (y[wrong] * share[wrong])[:, None]).sum(0) / len(at) / 10
            mean += (w - mean) / step
    return np.r_[mean[:-1] * scale, mean[-1] * 0.1]


def _duels(x: np.ndarray, names: np.ndarray) -> list[Duel]:
    out = []
    for yes, no in combinations(sorted(set(names)), 2):
        own = (names == yes) | (names == no)
        out.append(Duel(yes, no, train_svm(x[own], np.where(names[own] == yes, 1, -1))))
    return out


def fit_languages(docs: DataFrame, most: int = 4_000) -> LanguageModel:
    """Fit on about ``most`` rows of ``docs`` (``doc_id``, ``text``, ``lang``).

    Every language gets the same number of rows, or all it has.  Rows without a
    text or language are left out; the bound keeps what Spark's driver holds
    fixed.
    """
    sample = text_sample(docs.select("doc_id", "text", "lang").where("text is not null and lang is not null"), most, "lang")
    x, lang = collect_shares(sample, "lang", most, LETTERS)
    family = {code: name for name, codes in FAMILIES.items() for code in codes}
    families = defaultdict(list)
    for code in sorted(set(lang)):
        families[family.get(code, code)].append(code)
    of = np.array([family.get(code, code) for code in lang], object)
    return LanguageModel(dict(families), _duels(x, of),
                         {name: _duels(x[of == name], lang[of == name]) for name in families})


def _winner(names: list[str], duels: list[Duel], margins: np.ndarray) -> tuple[str, float]:
    """The name that wins most duels, then by the largest sum of margins, and how clearly."""
    won, total, least = dict.fromkeys(names, 0), dict.fromkeys(names, 0.0), dict.fromkeys(names, 1.0)
    for duel, margin in zip(duels, margins):
        sure = 1 / (1 + np.exp(-min(max(2 * margin, -50), 50)))
        for name, m, s in ((duel.yes, margin, sure), (duel.no, -margin, 1 - sure)):
            won[name] += m >= 0
            total[name] += m
            least[name] = min(least[name], s)
    best = max(names, key=lambda k: (won[k], total[k]))
    return best, float(least[best])


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for each row of ``docs``.

    Only the text is read, all of it.  A text that is null or has no letter,
    and any text under a model fitted without rows, is ``und`` with score 0.
    """
    duels = [*model.between, *(d for own in model.within.values() for d in own)]
    weights = np.array([d.weights for d in duels]).reshape(-1, BUCKETS + 1).T
    slots, at = {}, len(model.between)
    for name, own in model.within.items():
        slots[name] = slice(at, at + len(own))
        at += len(own)

    def judge(text: str, margins: np.ndarray) -> tuple[str, float]:
        if not model.families or next(filter(str.isalpha, text), None) is None:
            return UNKNOWN, 0.0
        family, sure = _winner(list(model.families), model.between, margins[:len(model.between)])
        best, own = _winner(model.families[family], model.within[family], margins[slots[family]])
        return best, sure * own

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = texts(batch)
        margins = TextGrams(own, LETTERS).scores(weights[:-1]) + weights[-1]
        found = list(map(judge, own, margins))
        return pa.RecordBatch.from_arrays(
            [column(batch, "doc_id"), pa.array([f[0] for f in found], pa.string()),
             pa.array([f[1] for f in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return map_texts(docs.select("doc_id", "text"), rows, "doc_id long, lang_pred string, score double")
