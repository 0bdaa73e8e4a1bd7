"""Quality rules learnt from labelled documents.

A decision list is grown by sequential covering: conditions on text
statistics are added while they single out bad documents, pruned against
documents held back, and the documents that a finished rule covers leave
before the next rule is grown.  The list is applied as one ordered Spark
``CASE`` expression.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.batches import boxed, column, map_texts
from keyflow.llm.samples import bounded_sample
from keyflow.llm.text_statistics import STATISTICS, statistics_columns

#: Features of the rules, as expressions over the statistics of a text.
FEATURES = {
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "marks_per_word": "n_marks / n_words",
    "digits_per_character": "n_digits / word_chars",
    "upper_share": "n_upper / greatest(n_upper + n_lower, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / n_words",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        v = values[self.feature]
        return v >= self.threshold if self.above else v < self.threshold

    def column(self) -> Column:
        v = F.expr(FEATURES[self.feature])
        return v >= self.threshold if self.above else v < self.threshold


Rule = tuple[Condition, ...]


def _covered(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(values.values()))), bool)
    for condition in rule:
        out &= condition.holds(values)
    return out


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, longest: int) -> Rule:
    """Add the condition with the highest information gain until no good document is covered."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while len(rule) < longest and (inside & ~bad).any():
        p, n = (inside & bad).sum(), (inside & ~bad).sum()
        best, most = None, 0.0
        for name, v in values.items():
            own = np.unique(v[inside])
            cuts = np.unique(np.quantile((own[1:] + own[:-1]) / 2, np.linspace(0, 1, 65))) if len(own) > 1 else []
            for cut in cuts:
                for above in (True, False):
                    took = inside & ((v >= cut) if above else (v < cut))
                    a, b = (took & bad).sum(), (took & ~bad).sum()
                    gain = a * (np.log2(a / (a + b)) - np.log2(p / (p + n))) if a else 0.0
                    if gain > most + 1e-9:
                        best, most = Condition(name, above, float(cut)), gain
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(values)
    return rule


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9,
                least: int = 3, longest: int = 3, most_rules: int = 12) -> list[Rule]:
    """An ordered list of rules that cover the bad documents.

    Every third document is held back for pruning.  A rule is kept when at
    least ``precision`` of the held-back documents it covers, and ``least``
    of them, are bad.  Without bad or without good documents there is no rule.
    """
    rules: list[Rule] = []
    held = np.arange(len(bad)) % 3 == 2
    free = np.ones(len(bad), bool)
    while len(rules) < most_rules and (free & bad & ~held).any() and (free & ~bad & ~held).any():
        use, test = free & ~held, free & held
        rule = _grow({k: v[use] for k, v in values.items()}, bad[use], longest)

        def worth(part: Rule) -> tuple[float, int]:
            covered = _covered(part, values) & test
            p, n = (covered & bad).sum(), (covered & ~bad).sum()
            return (p - n) / max(p + n, 1), -len(part)

        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth, default=())
        covered = _covered(rule, values)
        p, n = (covered & test & bad).sum(), (covered & test & ~bad).sum()
        if not rule or p < least or p < precision * (p + n):
            break
        rules.append(rule)
        free &= ~covered
    return rules


def rules_expression(rules: list[Rule]) -> Column:
    """The number of the first rule that a document meets, null where none does."""
    out = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules))):
        met = F.lit(True)
        for condition in rule:
            met = met & condition.column()
        out = F.when(met, F.lit(i)).otherwise(out)
    return out


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column of statistics after its own columns.

    Rows and columns stay as they are; the new column's name is
    ``text_statistics``, lengthened where ``docs`` has that name already.
    """
    name = "text_statistics"
    while name.lower() in map(str.lower, docs.columns):
        name += "_"

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = statistics_columns(column(batch, "text").to_pylist())
        return pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, name])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return map_texts(docs, rows, ", ".join([*fields, f"{name} struct<{STATISTICS}>"]))


def fit_rules(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> list[Rule]:
    """Learn rules from at most about ``most`` labelled documents.

    ``labels`` holds ``doc_id`` and ``quality`` (0 bad, 1 good); rows with
    nulls are left out.  The sample of labels is of bounded size, so it is
    broadcast to the documents; only its documents' numbers reach the driver.
    """
    known = labels.select("doc_id", "quality").dropna().dropDuplicates(["doc_id"])
    sample = F.broadcast(bounded_sample(known, F.col("doc_id"), most))
    rows = (with_statistics(docs.select("doc_id", "text").join(sample, "doc_id"))
            .select("doc_id", "quality", "text_statistics.*").where("n_words > 0")
            .select("doc_id", "quality", *[F.expr(e).alias(k) for k, e in FEATURES.items()])
            .toPandas().sort_values("doc_id", key=lambda k: k * 2654435761 % 4294967291))
    return learn_rules({k: rows[k].to_numpy(float) for k in FEATURES}, rows["quality"].to_numpy() == 0)


def _verdicts(counted: DataFrame, rules: list[Rule]) -> DataFrame:
    failed = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"
    return (counted.withColumn("base_failed", F.expr(failed))
            .withColumn("rule", F.when(F.col("n_words") > 0, rules_expression(rules)))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def judge_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The verdict on every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, the statistics of the text, ``base_failed`` (fewer than
    20 words, or more than 30 % of the words in repeated windows), ``rule`` (the
    first learnt rule met, else null) and ``kept``.  A null or empty text has no
    words and fails.  Other columns are ignored.
    """
    return _verdicts(with_statistics(docs.select("doc_id", "text")).select("doc_id", "text_statistics.*"), rules)


def drop_low_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    rows, unboxed = boxed(docs)
    return unboxed(_verdicts(with_statistics(rows).select("row", "text", "text_statistics.*"), rules).where("kept"))
