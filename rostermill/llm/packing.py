"""Pack tokenized documents into sequences of fixed length by cutting-stock column generation.

Piece lengths are counted in a small histogram.  A linear program over that histogram
chooses how often each pattern of lengths is used; a knapsack recursion finds the patterns
worth adding.  Rounded patterns are then dealt to the pieces by their rank within their length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostermill.llm.common import stored
from rostermill.sources.tables import read_table

# Lengths are counted in steps of this share of a sequence.
STEPS = 256
BUCKETS = 256
# How words are split before byte pairs are merged, for the byte-level vocabulary of 50,257 ids.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Runs of blanks from this length on go through the full tokenizer: the fast one steps back over
# each of their characters and runs out of stack near a million.
LONG_BLANKS = 100_000


@lru_cache(maxsize=1)
def _encoder(folder: str):
    """A function from a text to its ids under byte_bpe_50k.json.

    ``byte_bpe_50k.tiktoken`` holds the same vocabulary and gives the same ids several times
    faster; texts that spell out the special token or hold a very long run of blanks go through
    the tokenizer itself.
    """
    import base64
    import re

    import tiktoken
    from tokenizers import Tokenizer
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))

    long_blanks = re.compile(r"\s{%d}" % LONG_BLANKS)

    def encode(text: str | None) -> list[int]:
        if text and ("<|endoftext|>" in text or len(text) >= LONG_BLANKS and long_blanks.search(text)):
            return full.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text or "")
    return encode


def cut_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = 2048, end_id: int = 1,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token pieces of every document: doc_id, start, length, doc_tokens and ids.

    A document's ids, followed by ``end_id``, are cut into pieces of ``capacity`` and one
    shorter rest.  ``ids`` holds them as unsigned little-endian 32-bit numbers.  Null and empty
    texts are the end id alone; rows without or with repeated ids are packed like others.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _encoder(tokenizer_dir)
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = []
                for key, text in batch[at:at + 256].itertuples(index=False):
                    ids = np.array([*encode(text), end_id], dtype="<u4")
                    rows += [(key, s, len(part := ids[s:s + capacity]), len(ids), part.tobytes())
                             for s in range(0, len(ids), capacity)]
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids"]) \
                    .astype({"doc_id": "Int64"})
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInPandas(cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def best_pattern(prices: np.ndarray) -> tuple[float, np.ndarray]:
    """The multiset of lengths 1..n with sum at most n and the highest total price."""
    n = len(prices)
    value = np.zeros(n + 1)
    taken = np.zeros(n + 1, dtype=int)
    for room in range(1, n + 1):
        worth = prices[:room] + value[room - 1::-1]
        k = int(worth.argmax())
        value[room], taken[room] = (worth[k], k + 1) if worth[k] > value[room - 1] else (value[room - 1], 0)
    counts, room = np.zeros(n, dtype=int), n
    while room:
        if taken[room]:
            counts[taken[room] - 1] += 1
        room -= taken[room] or 1
    return value[n], counts


def solve_patterns(demand: np.ndarray, max_rounds: int = 2_000) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use them, so that every piece is packed once.

    ``demand[k]`` pieces have length k + 1; a sequence has room for ``len(demand)``.  The
    revised simplex method keeps one pattern per length; whole uses of each are taken,
    and the few pieces left by rounding are placed largest first.  Stopping after
    ``max_rounds`` new patterns costs some padding but no piece.
    """
    n = len(demand)
    lengths = np.flatnonzero(demand)
    patterns = [np.bincount([k], minlength=n) * (n // (k + 1)) for k in lengths]
    inverse = np.diag([1.0 / (n // (k + 1)) for k in lengths])
    used = inverse @ demand[lengths]
    for _ in range(max_rounds if len(lengths) else 0):
        prices = np.zeros(n)
        prices[lengths] = np.maximum(inverse.sum(axis=0), 0)
        value, pattern = best_pattern(prices)
        if value <= 1 + 1e-7:
            break
        change = inverse @ pattern[lengths]
        able = change > 1e-9
        ratio = np.where(able, used / np.where(able, change, 1), np.inf)
        out = int(ratio.argmin())
        patterns[out] = pattern
        used = np.maximum(used - ratio[out] * change, 0)
        used[out] = ratio[out]
        inverse[out] /= change[out]
        others = np.arange(len(lengths)) != out
        inverse[others] -= np.outer(change[others], inverse[out])
    result, left = [], demand.astype(int).copy()
    for pattern, often in zip(patterns, used):
        held = pattern > 0
        whole = min(int(often + 1e-6), int((left[held] // pattern[held]).min()))
        if whole:
            result.append((pattern, whole))
            left -= pattern * whole
    while left.any():
        fill, room = np.zeros(n, dtype=int), n
        for k in np.flatnonzero(left)[::-1]:
            fill[k] = min(left[k], room // (k + 1))
            room -= fill[k] * (k + 1)
        whole = int((left[fill > 0] // fill[fill > 0]).min())
        result.append((fill, whole))
        left -= fill * whole
    return result


def deal(patterns: list[tuple[np.ndarray, int]]) -> list[tuple[int, int, int, int, int]]:
    """Rank ranges and their sequences: (length class, first rank, end rank, first sequence, slot)."""
    ranges, given, sequence = [], {}, 0
    for pattern, often in patterns:
        slot = 0
        for k in np.flatnonzero(pattern)[::-1]:
            for _ in range(pattern[k]):
                first = given.get(k, 0)
                given[k] = first + often
                ranges.append((int(k) + 1, first, first + often, sequence, slot))
                slot += 1
        sequence += often
    return ranges


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to pieces that have doc_id, start and length (1 to capacity).

    Pieces of a sequence follow each other without gaps and never exceed ``capacity``.
    Ranks come from counts per length and hash bucket, so no task sorts all pieces of one
    length.  An empty table gives no rows.
    """
    steps = min(STEPS, capacity)
    # A piece takes the room of the next full step, so a sequence never overflows.
    kind = F.ceil(F.col("length") * steps / capacity).cast("int")
    placed = stored(pieces.withColumn("kind", kind).withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(BUCKETS)).cast("int")), "pieces")
    counts = placed.groupBy("kind", "bucket").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("kind").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    counts = stored(counts.withColumn("before", before), "piece-counts")
    demand = np.zeros(steps, dtype=np.int64)
    for row in counts.groupBy("kind").agg(F.sum("n").alias("n")).collect():
        demand[row.kind - 1] = row.n
    ranges = placed.sparkSession.createDataFrame(
        deal(solve_patterns(demand)) or [(0, 0, 0, 0, 0)],
        "kind int, first long, end long, sequence long, slot int")
    in_bucket = F.row_number().over(Window.partitionBy("kind", "bucket").orderBy("doc_id", "start"))
    # Both tables have at most a few ten thousand rows, whatever the number of pieces.
    ranked = placed.withColumn("nth", in_bucket) \
        .join(F.broadcast(counts.select("kind", "bucket", "before")), ["kind", "bucket"]) \
        .withColumn("rank", F.col("before") + F.col("nth") - 1)
    dealt = ranked.join(F.broadcast(ranges), "kind").filter("rank >= first AND rank < end") \
        .withColumn("sequence_id", F.col("sequence") + F.col("rank") - F.col("first"))
    earlier = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return dealt.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))) \
        .select(*pieces.columns, "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document goes, with a checksum of its ids.

    ``tokenizer_dir`` holds the vocabulary files; without it, the environment variable
    TOKENIZER_DIR names the folder.
    """
    pieces = cut_documents(read_table(spark, folder, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return pack_pieces(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
