"""Toxicity scores from character n-grams: a linear classifier whose features are
scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.llm.common import stored
from rostermill.sources.tables import read_table

BUCKET_BITS = 20
GRAM_SIZES = (4, 5, 6)
BLOCK_CHARS = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Hash buckets of the chosen n-grams, their weights and the intercept."""
    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def gram_buckets(text: str | None) -> Iterator[np.ndarray]:
    """Hash buckets of every n-gram of a text, in blocks, repeats included.

    Letters are lower-cased, and any run of white space counts as one blank, also at both
    ends, so that n-grams know where words begin.  A null text is like an empty one.
    """
    clean = f" {' '.join((text or '').lower().split())} "
    for start in range(0, len(clean), BLOCK_CHARS):
        part = clean[start:start + BLOCK_CHARS + max(GRAM_SIZES) - 1]
        chars = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        grams = chars
        for n in range(2, max(GRAM_SIZES) + 1):
            if len(chars) < n:
                break
            grams = grams[:-1] * np.uint32(0x01000193) + chars[n - 1:]
            if n in GRAM_SIZES:
                mixed = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * n)
                yield mixed >> np.uint32(32 - BUCKET_BITS)


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of each label that hold each bucket, per partition."""
    found = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int32)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            seen = np.zeros(1 << BUCKET_BITS, dtype=bool)
            for grams in gram_buckets(text):
                seen[grams] = True
            found[label] += seen
    held = np.flatnonzero(found.any(axis=0))
    yield pd.DataFrame({"bucket": held.astype(np.int32), "clean": found[0, held], "toxic": found[1, held]})


def _feature_finder(buckets: np.ndarray):
    """A function from a text to the distinct chosen features that it holds."""
    place = np.full(1 << BUCKET_BITS, -1, dtype=np.int32)
    place[buckets] = np.arange(len(buckets))

    def find(text: str | None) -> np.ndarray:
        hits = [f[f >= 0] for f in (place[g] for g in gram_buckets(text))]
        return np.unique(np.concatenate(hits)) if hits else np.empty(0, dtype=np.int32)
    return find


def fit_logistic(row: np.ndarray, feature: np.ndarray, label: np.ndarray, scale: np.ndarray,
                 penalty: float = 2e-4, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and intercept of a ridge logistic regression.

    Row ``row[k]`` holds feature ``feature[k]`` with the value ``scale[feature[k]]``; all other
    values are zero.  Accelerated gradient descent over all rows.
    """
    value, rows = scale[feature], len(label)
    rate = 4.0 / (float((value ** 2).sum()) / rows + 4 * penalty + 1.0)
    w = last = np.zeros(len(scale))
    b = last_b = float(np.log((label.sum() + 1) / (rows - label.sum() + 1)))
    for k in range(steps):
        push = k / (k + 3)
        at, at_b = w + push * (w - last), b + push * (b - last_b)
        sums = np.bincount(row, weights=(at * scale)[feature], minlength=rows) + at_b
        error = 1 / (1 + np.exp(-np.clip(sums, -30, 30))) - label
        slope = np.bincount(feature, weights=error[row], minlength=len(scale)) * scale / rows
        last, last_b = w, b
        w, b = at - rate * (slope + penalty * at), at_b - rate * float(error.mean())
    return w * scale, b


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000,
                 max_features: int = 2_048, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic") -> ToxicityModel:
    """Learn from labelled documents (label 0 or 1; other labels are ignored).

    At most ``max_documents`` labelled documents are used, taken in the order of a hash of
    their ids; their whole texts count.  The ``max_features`` n-gram buckets that tell the
    labels apart best (by likelihood ratio) become features.  Without documents of both
    labels the model has no features and gives every text the same score: one half without
    any labelled document, else on the side of the only label.
    """
    chosen = labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()) \
        .groupBy(F.col(id_col).alias("chosen_id")).agg(F.max(label_col).cast("int").alias("label")) \
        .orderBy(F.xxhash64("chosen_id"), "chosen_id").limit(max_documents)
    # The sample has max_documents rows of two numbers, so its broadcast is bounded.
    sample = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                    .join(F.broadcast(chosen), F.col("id") == F.col("chosen_id"))
                    .select("text", "label"), "toxicity-sample")
    counts = sample.mapInPandas(_count_grams, "bucket int, clean long, toxic long") \
        .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    totals = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    n_clean, n_toxic = totals.get(0, 0), totals.get(1, 0)
    if not (n_clean and n_toxic):
        return ToxicityModel(np.empty(0, np.int32), np.empty(0, np.float32),
                             float(np.log((n_toxic + 1) / (n_clean + 1))))

    def gain(part: Column, of: int, expected: Column) -> Column:
        missing = F.lit(of) - part
        rest = F.lit(of) - expected
        return F.when(part > 0, part * F.log(part / expected)).otherwise(0.0) \
            + F.when((missing > 0) & (rest > 0), missing * F.log(missing / rest)).otherwise(0.0)
    share = (F.col("clean") + F.col("toxic")) / F.lit(n_clean + n_toxic)
    best = counts.withColumn("gain", gain(F.col("clean"), n_clean, share * n_clean)
                             + gain(F.col("toxic"), n_toxic, share * n_toxic)) \
        .orderBy(F.desc("gain"), "bucket").limit(max_features).toPandas()
    buckets = best["bucket"].to_numpy()
    ratio = np.log((best["toxic"].to_numpy() + 1) / (n_toxic + 2)) \
        - np.log((best["clean"].to_numpy() + 1) / (n_clean + 2))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = _feature_finder(buckets)
        for batch in batches:
            yield pd.DataFrame({"held": [find(t).astype("<u2").tobytes() for t in batch["text"]],
                                "label": batch["label"]})
    rows = sample.mapInPandas(features, "held binary, label int").collect()
    feature = np.frombuffer(b"".join(r.held for r in rows), dtype="<u2")
    row = np.repeat(np.arange(len(rows)), [len(r.held) // 2 for r in rows])
    weights, intercept = fit_logistic(row, feature, np.array([r.label for r in rows], dtype=float), ratio)
    return ToxicityModel(buckets, weights.astype(np.float32), intercept)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability that a text is toxic, from 0 to 1; null and empty texts get one too."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = _feature_finder(model.buckets)
        for texts in batches:
            sums = np.array([model.weights[find(t)].sum() for t in texts], dtype=np.float64)
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums + model.intercept, -30, 30))))
    return score(text)


def held_out(id_col: Column) -> Column:
    """Whether a document is kept from training: one id in five, by checksum; null ids are not."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document, learned without the held-out ids."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    model = fit_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       toxicity_score(model, F.col("text")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
