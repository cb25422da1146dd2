"""Quality rules learned as a decision list.

Sequential covering looks for threshold conditions on text statistics that single out the
documents labelled bad: a rule grows condition by condition, is pruned on rows that it has not
seen, and covers its documents before the next rule is sought.  The list becomes one
ordered conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.llm.common import SPACES, let, word_array
from rostermill.sources.tables import read_table

SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Condition:
    """A threshold on one statistic."""
    feature: str
    above: bool
    bound: float

    def holds(self, value):
        """Whether the condition holds, for a column as well as for an array of numbers."""
        return value > self.bound if self.above else value <= self.bound


Rule = tuple[Condition, ...]


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a run of three words found twice or more in the text.

    Runs are compared by 64-bit hashes, sorted so that equal ones are neighbours.
    """
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("run"), i.alias("at")))

    def places(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda r, i: (F.get(ordered, i - 1)["run"] == r["run"])
                         | (F.get(ordered, i + 1)["run"] == r["run"]))
        return F.sort_array(twice["at"])

    def covered(at: Column) -> Column:
        # Each run covers its three words, less those that the next run covers too.
        steps = F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1) - p, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)
    return F.when(F.size(words) < 3, 0).otherwise(let(let(F.sort_array(runs), places), covered)).cast("long")


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text column by n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and
    n_capitals.  Null and blank texts have none of them."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    others = [c for c in docs.columns if c != text_col]
    split = docs.select(*others, text.alias("_text"), word_array(text).alias("_words"))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return split.select(
        *others, F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.regexp_replace("_text", SPACES, "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).alias("n_repeat_words"),
        F.regexp_count("_text", F.lit("[A-Z]")).cast("long").alias("n_capitals"))


def features() -> dict[str, Column]:
    """Statistics that do not grow with the length of a text."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {"word_length": F.col("word_chars") / words, "symbols_per_word": F.col("n_symbols") / words,
            "repeated_share": F.col("n_repeat_words") / words, "repeated_lines_per_word": F.col("n_dup_lines") / words,
            "capital_share": F.col("n_capitals") / chars}


def _covers(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    held = np.ones(len(next(iter(values.values()))), dtype=bool)
    for c in rule:
        held &= c.holds(values[c.feature])
    return held


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, most: int, cuts: int) -> Rule:
    """Add the condition of highest information gain until no good document is covered."""
    rule, held = (), np.ones(len(bad), dtype=bool)
    while len(rule) < most and (~bad & held).any() and (bad & held).any():
        p0, n0 = (bad & held).sum(), (~bad & held).sum()
        best, gain = None, 1e-6
        for name, column in values.items():
            for bound in np.unique(np.quantile(column[held], np.linspace(0, 1, cuts))):
                for above in (True, False):
                    condition = Condition(name, above, float(bound))
                    now = held & condition.holds(column)
                    p, n = (bad & now).sum(), (~bad & now).sum()
                    if p and (g := p * (np.log2(p / (p + n)) - np.log2(p0 / (p0 + n0)))) > gain:
                        best, gain = condition, g
        if best is None:
            break
        rule += (best,)
        held &= best.holds(values[best.feature])
    return rule


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, max_rules: int = 12, max_conditions: int = 4,
                min_precision: float = 0.9, cuts: int = 40) -> list[Rule]:
    """An ordered list of rules for the documents marked ``bad``.

    Two rows of three grow a rule and the third prunes it.  A rule must be right for at least
    ``min_precision`` of the pruning rows that it covers, so good documents stay; the bad
    documents under a rule that fails are given up, and the search goes on.
    """
    rules, left = [], np.ones(len(bad), dtype=bool)
    growing = np.arange(len(bad)) % 3 > 0
    for _ in range(3 * max_rules):
        grown, unseen = left & growing, left & ~growing
        if len(rules) == max_rules or not bad[grown].any():
            break
        rule = _grow({k: v[grown] for k, v in values.items()}, bad[grown], max_conditions, cuts)
        if not rule:
            break
        rest = {k: v[unseen] for k, v in values.items()}

        def precision(r: Rule) -> float:
            held = _covers(r, rest)
            return bad[unseen][held].mean() if held.any() else 0.0
        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=lambda r: (precision(r), -len(r)))
        held = _covers(rule, values)
        if precision(rule) >= min_precision:
            rules.append(rule)
            left &= ~held
        else:
            left &= ~(held & bad)
    return rules


def keeps(rules: list[Rule]) -> Column:
    """The decision list as one expression: false for the first rule that holds, else true."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        held = F.lit(True)
        for c in rule:
            held &= c.holds(features()[c.feature])
        verdict = F.when(held, F.lit(False)).otherwise(verdict)
    return verdict


def fit_rules(docs: DataFrame, labels: DataFrame, max_documents: int = 10_000, id_col: str = "doc_id",
              text_col: str = "text", label_col: str = "quality") -> list[Rule]:
    """Learn rules from labelled documents (1 good, 0 bad; other labels are ignored).

    At most ``max_documents`` of them are used, in the order of a hash of their ids; only their
    statistics reach the caller.  Without bad examples there are no rules, and all is kept.
    """
    chosen = labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()) \
        .groupBy(F.col(id_col).alias("chosen_id")).agg(F.min(label_col).alias("label")) \
        .orderBy(F.xxhash64("chosen_id"), "chosen_id").limit(max_documents)
    # The sample has max_documents rows of two numbers, so its broadcast is bounded.
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .join(F.broadcast(chosen), F.col("id") == F.col("chosen_id")).select("id", "label", "text")
    rows = sorted(text_statistics(sample).select("id", "label", *[c.alias(k) for k, c in features().items()]).collect())
    if not rows:
        return []
    table = np.array([r[1:] for r in rows], dtype=float)
    return learn_rules({k: table[:, 1 + i] for i, k in enumerate(features())}, table[:, 0] == 0)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, the fixed checks, and the learned verdict."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rules = fit_rules(docs, read_table(spark, folder, "labels"))
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    return text_statistics(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & keeps(rules)).alias("kept"))
