"""A quality classifier that needs no labelled documents.

Several simple heuristics each call a document good, bad or neither.  They
overlap and err, so expectation-maximisation estimates from all documents'
votes how reliable each heuristic is, and with that how likely a document is
good given its votes.  These posterior labels train a linear scorer over
hashed trigrams, which then judges every text by itself.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.batches import column, map_texts, texts
from keyflow.llm.grams import BUCKETS, TextGrams, collect_shares
from keyflow.llm.quality_rules import with_statistics
from keyflow.llm.samples import text_sample

#: The heuristics: when they call a document bad, and when good.
HEURISTICS = {
    "symbols": ("n_symbols > 0.2 * n_words", "n_symbols < 0.02 * n_words"),
    "symbol_share": ("n_symbols > 0.03 * word_chars", "n_symbols < 0.005 * word_chars"),
    "tables": ("n_bars > 0.2 * n_words", "n_bars = 0"),
    "shouting": ("n_upper > n_lower", "n_upper < 0.3 * n_lower"),
    "marks": ("n_marks > 0.3 * n_words", "n_marks < 0.1 * n_words"),
    "repeats": ("n_repeat_words > 0.3 * n_words", "n_repeat_words < 0.05 * n_words and n_words > 20"),
    "copied_lines": ("n_dup_lines > 0.3 * n_lines", "n_dup_lines = 0 and n_lines > 1"),
}
BAD, NONE, GOOD = "0", "-", "1"


def with_votes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``votes``: one character per heuristic, 1 for good, 0
    for bad and - for neither.  A text without words gets no votes."""
    counted = with_statistics(docs.select("doc_id", "text")).select("doc_id", "text", "text_statistics.*")
    calls = [F.when(F.expr(f"n_words > 0 and {bad}"), BAD)
             .when(F.expr(f"n_words > 0 and {good}"), GOOD).otherwise(NONE) for bad, good in HEURISTICS.values()]
    return counted.select("doc_id", "text", F.concat(*calls).alias("votes"))


class LabelModel(NamedTuple):
    """Share of good documents, and how often each heuristic complains about bad and good ones."""

    good: float
    complains: np.ndarray  # heuristic, document good

    def posterior(self, pattern: str) -> float:
        """How likely a document with these votes is good; a heuristic without a vote says nothing."""
        odds = np.log(self.good / (1 - self.good))
        for vote, (bad, good) in zip(pattern, self.complains):
            odds += np.log(good / bad) if vote == BAD else np.log((1 - good) / (1 - bad)) if vote == GOOD else 0
        return float(1 / (1 + np.exp(-np.clip(odds, -50, 50))))


def fit_label_model(patterns: dict[str, int], rounds: int = 50) -> LabelModel:
    """Estimate the heuristics' reliability from how many documents show each vote pattern.

    Starts by taking every document with a complaint as bad.  Without patterns
    no vote means anything.
    """
    if not patterns:
        return LabelModel(0.5, np.full((len(HEURISTICS), 2), 0.5))
    names, counts = list(patterns), np.array(list(patterns.values()), float)
    complaint = np.array([[v == BAD for v in p] for p in names], float)
    voted = np.array([[v != NONE for v in p] for p in names], float)
    good = np.where(complaint.any(1), 0.05, 0.95)
    for _ in range(rounds):
        weight = np.stack([(1 - good) * counts, good * counts])
        rates = ((weight @ complaint + 0.5) / (weight @ voted + 1)).T
        model = LabelModel(float(np.clip(weight[1].sum() / counts.sum(), 0.01, 0.99)), rates)
        good = np.array([model.posterior(p) for p in names])
    return model


def train_scorer(x: np.ndarray, good: np.ndarray, epochs: int = 60, seed: int = 7) -> np.ndarray:
    """Logistic weights (bias last) for probabilistic labels ``good``."""
    if not len(x):
        return np.zeros(BUCKETS + 1)
    scale = 1 / max(float(np.sqrt((x ** 2).sum(1)).mean()), 1e-9)
    x = np.c_[x * scale, np.full(len(x), 1, x.dtype)]
    share = np.where(good > 0.5, 0.5 / max((good > 0.5).mean(), 0.02), 0.5 / max((good <= 0.5).mean(), 0.02))
    rng, w, squares = np.random.default_rng(seed), np.zeros(x.shape[1]), np.full(x.shape[1], 1e-8)
    for _ in range(epochs):
        for at in np.array_split(rng.permutation(len(x)), max(len(x) // 64, 1)):
            sure = 1 / (1 + np.exp(-np.clip(x[at] @ w, -50, 50)))
            step = ((sure - good[at]) * share[at]) @ x[at] / len(at) + 1e-5 * w
            squares += step ** 2
            w -= 0.2 * step / np.sqrt(squares)
    return np.r_[w[:-1] * scale, w[-1]]


def fit_quality(docs: DataFrame, most: int = 4_000) -> tuple[LabelModel, np.ndarray]:
    """The label model from the votes on all of ``docs``, and a scorer trained on about ``most`` of them."""
    # at most 3 to the power of the number of heuristics patterns
    patterns = {r["votes"]: r["count"] for r in with_votes(docs).groupBy("votes").count().collect()}
    model = fit_label_model(patterns)
    sample = text_sample(docs.select("doc_id", "text").where("length(text) > 0"), most)
    x, own = collect_shares(with_votes(sample), "votes", most)
    return model, train_scorer(x, np.array([model.posterior(p) for p in own]))


def score_quality(docs: DataFrame, weights: np.ndarray, least: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``kept`` (``score`` of ``least`` or more) per row.

    The whole text is scored.  A null or empty text scores 0.
    """

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = texts(batch)
        margins = TextGrams(own).scores(weights[:-1, None])[:, 0] + weights[-1]
        sure = np.where([bool(t) for t in own], 1 / (1 + np.exp(-np.clip(margins, -50, 50))), 0.0)
        return pa.RecordBatch.from_arrays([column(batch, "doc_id"), pa.array(sure), pa.array(sure >= least)],
                                          names=["doc_id", "score", "kept"])

    return map_texts(docs.select("doc_id", "text"), rows, "doc_id long, score double, kept boolean")
