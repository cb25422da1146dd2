"""Draw the documents that look most like a target collection, by importance resampling.

Words and word pairs are hashed into buckets.  A bucket's gain says how much more often the target
uses it than the documents do; a document's weight is the mean gain of its features.
Random noise on each weight turns the highest scores into a weighted draw without repeats.
The limit that the last drawn document sets is found by counting, so only drawn documents are sorted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostermill.llm.common import UPPER, stored
from rostermill.sources.tables import read_table

BUCKETS = 10_000
# ASCII letters, and every character beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(UPPER, UPPER.lower())
# Pivots per pass over the scores.
PIVOTS = 15


def feature_buckets(text: str | None) -> tuple[int, np.ndarray]:
    """Number of words, and the buckets of all words and pairs of neighbouring words."""
    words = [w.encode("utf-8", "surrogatepass") for w in WORD.findall((text or "").translate(LOWER))]
    singles = list(map(crc32, words))
    # A pair's checksum carries on from that of its first word.
    pairs = map(crc32, map(b" ".__add__, words[1:]), singles)
    return len(words), np.array([*singles, *pairs], dtype=np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts (column ``text``) fall into each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(feature_buckets(text)[1], minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})
    counts = np.zeros(BUCKETS, dtype=np.int64)
    found = texts.mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts[found["bucket"]] = found["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Whole thousandths of the log ratio of a bucket's smoothed shares in target and source."""
    s_all, t_all = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def _weigh(gains: np.ndarray):
    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                n_words, found = feature_buckets(text)
                rows.append((n_words, len(found), int(gains[found].sum()) // max(len(found), 1)))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"]) \
                .assign(id=batch["id"].to_numpy()).astype({"id": "Int64"})
    return weigh


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in whole thousandths, the same for a key in every run."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def kth_smallest(rows: DataFrame, key: Column, k: int):
    """The k-th smallest key, k from 1 to the number of rows; ``rows`` is read a few times.

    Each pass draws random keys of the range still open and counts exactly how many rows lie
    below and at each of them; the range then shrinks to the gap that holds the k-th key.
    """
    rows = rows.select(key.alias("key"))
    low = high = None
    turn = 0
    while True:
        turn += 1
        still = rows
        if low is not None:
            still = still.filter(F.col("key") > low)
        if high is not None:
            still = still.filter(F.col("key") < high)
        # Distinct, or the copies of one key could fill the draw again and again.
        drawn = still.distinct().orderBy(F.xxhash64("key", F.lit(turn)), "key").limit(PIVOTS).collect()
        pivots = [_literal(row.key, rows.schema["key"].dataType) for row in sorted(drawn, key=lambda r: tuple(r.key))]
        counts = rows.agg(*[F.count_if(F.col("key") < p) for p in pivots],
                          *[F.count_if(F.col("key") == p) for p in pivots]).first()
        for i, pivot in enumerate(pivots):
            below, at = counts[i], counts[len(pivots) + i]
            if below < k <= below + at:
                return pivot
            if below >= k:
                high = pivot
                break
            low = pivot


def _literal(values, kind) -> Column:
    return F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, kind.fields)])


def with_rank(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Rows with their rank from 1 on, sorted in parallel: each sorted part starts where the
    rows of the parts before it end."""
    # Stored, because the numbers depend on how the sorted rows are split.
    placed = stored(rows.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()), "ranked")
    part, nth = F.shiftright("_place", 33), F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    # One row per part.
    starts = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    return placed.join(F.broadcast(starts), part == F.col("_part")) \
        .withColumn("rank", F.col("_before") + nth + 1).select(*rows.columns, "rank")


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
              id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """Every document's id, n_words, n_features, weight, score and rank among those drawn, else null.

    Of the documents with at least ``min_words`` words, ``percent`` percent are drawn, those with
    the highest scores; of equal scores the smaller id comes first, missing ids last.  Null and
    empty texts have no features and weight 0.  Rows that repeat an id share its noise.  An empty
    target or an empty table of documents is no error; the latter gives no rows.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    gains = bucket_gains(bucket_counts(texts), bucket_counts(target.select(F.col(target_col).alias("text"))))
    weighed = texts.mapInPandas(_weigh(gains), "id long, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + noise(F.coalesce(F.col("id").cast("string"),
                                                                                   F.lit("")), seed)), "scores")
    able = scored.filter(F.col("n_words") >= min_words)
    drawn = able.count() * percent // 100
    if not drawn:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    # Rows equal in all parts of the key are alike, so it does not matter which of them is drawn.
    order = {"score": -F.col("score"), "last": F.col("id").isNull(), "id": F.coalesce("id", F.lit(0)),
             "features": F.col("n_features"), "weight": F.col("weight")}
    key = F.struct(*[c.alias(name) for name, c in order.items()])
    last = kth_smallest(able, key, drawn)
    winners = with_rank(able.filter(key <= last), [key])
    rest = scored.filter((F.col("n_words") < min_words) | (key > last))
    return winners.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))) \
        .unionByName(rest.withColumn("rank", F.lit(None).cast("long")))


def drawn_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, score and rank of every document in a draw toward the benchmark texts."""
    found = draw_like(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")
