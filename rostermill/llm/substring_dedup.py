"""Remove passages that documents repeat, found with a compressed full-text index per shard.

A window is a run of consecutive words.  Each window is named by its anchor, the short word run
of lowest hash inside it, so equal windows always have equal anchors.  Only windows whose
anchor occurs twice can repeat; they are cut out in blocks and brought together by anchor.
Each shard of blocks becomes an FM-index, and backward search over its wavelet matrix
tells for every window how early its word sequence starts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from rostermill.llm.common import stored
from rostermill.llm.near_dedup import mix64
from rostermill.sources.tables import read_table

WINDOW = 20
ANCHOR_WORDS = 6
SHARD_WORDS = 1_000_000
# Anchors that occur more often have their windows spread over shards one by one.
SPREAD_ABOVE = 5_000
# Which byte values separate words.
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, unchanged; null and blank texts have none."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def anchors(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hashes of a document's windows: (hash, first window, end window) of each run of
    windows that share an anchor."""
    run = min(ANCHOR_WORDS, window)
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    grams = np.zeros(len(words) - run + 1, dtype=np.uint64)
    for k in range(run):
        grams = mix64(grams + hashes[k:len(words) - run + 1 + k])
    lowest = np.lib.stride_tricks.sliding_window_view(grams, window - run + 1).argmin(axis=1)
    places = lowest + np.arange(len(lowest))
    first = np.flatnonzero(np.diff(places, prepend=-1))
    return grams[places[first]].view(np.int64), first, np.append(first[1:], len(places))


class WordIndex:
    """An FM-index over a sequence of small integers, with ranks from a wavelet matrix."""

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        """Sort suffixes by their first ``depth`` symbols, enough for patterns of that length.

        The last symbol must be 0, which no pattern holds.
        """
        order, span = symbols.astype(np.int64), 1
        while span < depth:
            later = np.zeros_like(order)
            later[:-span] = order[span:] + 1
            order = np.unique(order * (int(later.max()) + 1) + later, return_inverse=True)[1]
            span *= 2
        self.places = np.argsort(order, kind="stable")
        self.size = len(symbols)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        rest = symbols[self.places - 1]
        self.levels = []
        for shift in reversed(range(max(1, int(symbols.max()).bit_length()))):
            bit = (rest >> shift) & 1
            padded = np.zeros(-(-(len(bit) + 1) // 64) * 64, dtype=np.uint8)
            padded[:len(bit)] = bit
            packed = np.packbits(padded, bitorder="little").view(np.uint64)
            ones = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((shift, packed, ones, int(len(bit) - bit.sum())))
            rest = np.concatenate([rest[bit == 0], rest[bit == 1]])
        every = np.arange(len(self.before) - 1)
        self.origin = self._descend(every, np.zeros(len(every), dtype=np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, packed, ones, zeros in self.levels:
            word, low = at >> 6, (at & 63).astype(np.uint64)
            ahead = ones[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << low) - np.uint64(1)))
            at = np.where((symbol >> shift) & 1, zeros + ahead, at - ahead)
        return at

    def extend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """One step of backward search: where suffixes before ``at`` go once led by ``symbol``."""
        return self.before[symbol] + self._descend(symbol, at) - self.origin[symbol]

    def earliest(self, symbols: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        """For each pattern ``symbols[start:start + length]``, the first place where it occurs."""
        found = starts.copy()
        asked = np.arange(len(starts))
        low, high = np.zeros(len(starts), dtype=np.int64), np.full(len(starts), self.size)
        for k in reversed(range(length)):
            symbol = symbols[starts[asked] + k]
            low, high = self.extend(symbol, low), self.extend(symbol, high)
            several = high - low > 1
            asked, low, high = asked[several], low[several], high[several]
        if len(asked):
            ranges, which = np.unique(low, return_inverse=True)
            ends = np.zeros(len(ranges), dtype=np.int64)
            ends[which] = high
            bounds = np.stack([ranges, ends], axis=1).ravel()
            lowest = np.minimum.reduceat(np.append(self.places, self.size), bounds)[::2]
            found[asked] = lowest[which]
        return found


def repeated_windows(blocks: list[bytes], window: int) -> list[np.ndarray]:
    """Which windows of each block occur earlier, in an earlier block or further up in it."""
    words = [b.split() for b in blocks]
    sizes = np.array([len(w) for w in words])
    flat = np.empty(int(sizes.sum()), dtype=object)
    flat[:] = [w for block in words for w in block]
    ids = pd.factorize(flat)[0] + 1
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    symbols = np.zeros(starts[-1], dtype=np.int64)
    symbols[np.arange(len(ids)) + np.repeat(np.arange(len(blocks)), sizes)] = ids
    counts = sizes - window + 1
    first = np.concatenate([[0], np.cumsum(counts)])
    asked = np.arange(first[-1]) + np.repeat(starts[:-1] - first[:-1], counts)
    again = WordIndex(symbols, window).earliest(symbols, asked, window) < asked
    return np.split(again, first[1:-1])


def _scan(window: int):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = split_words(text)
                whole = b" ".join(words)
                rows.append((len(words), hashlib.sha256(whole).hexdigest(), xxh3_128_digest(whole),
                             anchors(words, window)[0]))
            yield pd.DataFrame(rows, columns=["n_words", "sha256", "same", "anchors"]).assign(id=batch["id"].values)
    return scan


def _blocks(window: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                rows = []
                for key, text, again, often in batch[at:at + 200][["id", "text", "again", "often"]].itertuples(index=False):
                    words = split_words(text)
                    hashes, first, end = anchors(words, window)
                    spread = np.isin(hashes, often)
                    for k in np.flatnonzero(np.isin(hashes, again)):
                        if spread[k]:
                            for s in range(first[k], end[k]):
                                block = b" ".join(words[s:s + window])
                                rows.append((xxh3_64_intdigest(block) - (1 << 63), block, key, s, 1))
                        else:
                            rows.append((hashes[k], b" ".join(words[first[k]:end[k] + window - 1]), key,
                                         first[k], end[k] - first[k]))
                yield pd.DataFrame(rows, columns=["anchor", "words", "id", "start", "windows"])
    return cut


def _search(window: int):
    def search(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["id", "start"])
        again = repeated_windows(list(shard["words"]), window)
        return pd.DataFrame({"anchor": shard["anchor"], "block": shard["block"], "id": shard["id"],
                             "start": shard["start"], "again": [np.flatnonzero(a) for a in again]})
    return search


def _removed(words: list[bytes], starts: np.ndarray, window: int) -> np.ndarray:
    """Mask of the words that the windows at ``starts`` cover."""
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return np.cumsum(edges[:-1]) > 0


def _without(text: str, gone: np.ndarray) -> str:
    """A text without the marked words; all white space around the others stays."""
    if gone.all():
        return ""
    raw = text.encode("utf-8", "surrogatepass")
    edges = np.diff(IS_SPACE[np.frombuffer(raw, dtype=np.uint8)], prepend=True, append=True)
    starts, ends = np.flatnonzero(edges).reshape(-1, 2).T
    runs = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
    cuts = [0, *np.stack([starts[runs[:, 0]], ends[runs[:, 1] - 1]], axis=1).ravel(), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(cuts[::2], cuts[1::2])).decode("utf-8", "replace")


def _keep(window: int):
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, starts in batch[["id", "text", "starts"]].itertuples(index=False):
                words = split_words(text)
                gone = _removed(words, np.asarray(starts, dtype=np.int64), window)
                kept = b" ".join(w for w, g in zip(words, gone) if not g)
                rows.append((key, int(gone.sum()), hashlib.sha256(kept).hexdigest(), _without(text, gone)))
            yield pd.DataFrame(rows, columns=["id", "n_removed", "kept_sha256", "kept_text"])
    return keep


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: id, n_words, n_removed, kept_sha256 and kept_text.

    A word goes when a window of ``window`` words that covers it has a word sequence which
    also starts earlier: in a document of smaller id, or further up in the same one.
    Windows are judged on the input.  ``kept_text`` is the text without those words, with its
    line breaks and indentation; it is null where nothing was removed.  ``kept_sha256`` is taken
    over the kept words joined by one blank.  Null, blank and short texts lose nothing.  Ids
    tell documents apart: rows that share one must hold the same text and are judged as one
    document, and rows without one lose only copies of whole documents.  ``common.numbered``
    gives rows ids of their own.  An empty table gives no rows; other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    scanned = stored(texts.mapInPandas(
        _scan(window), "n_words int, sha256 string, same binary, anchors array<long>, id long"), "scanned")
    # A later copy of a whole document loses all its windows; only first copies go on.
    firsts = stored(scanned.filter((F.col("n_words") >= window) & F.col("id").isNotNull())
                    .groupBy("same").agg(F.min("id").alias("id")), "first-copies")
    named = scanned.join(firsts.select("id"), "id", "left_semi").dropDuplicates(["id"]) \
        .select("id", F.explode("anchors").alias("anchor"))
    counts = stored(named.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1"), "repeated-anchors")
    marked = named.distinct().join(counts, "anchor").groupBy("id").agg(
        F.collect_list("anchor").alias("again"),
        F.collect_list(F.when(F.col("n") > SPREAD_ABOVE, F.col("anchor"))).alias("often"))
    suspects = stored(texts.join(marked, "id").dropDuplicates(["id"]), "suspects")
    blocks = suspects.mapInPandas(_blocks(window), "anchor long, words binary, id long, start int, windows int") \
        .withColumn("block", F.xxhash64("words"))
    distinct = stored(blocks.groupBy("anchor", "block").agg(
        F.min(F.struct("id", "start")).alias("first"), F.first("words").alias("words"),
        F.sum("windows").alias("windows")).select("anchor", "block", "first.*", "words", "windows"), "blocks")
    total = distinct.agg(F.sum(F.size(F.split(F.col("words").cast("string"), " ")))).first()[0] or 0
    shard = F.pmod(F.xxhash64("anchor"), F.lit(total // SHARD_WORDS + 1)).alias("shard")
    judged = stored(distinct.groupBy(shard).applyInPandas(
        _search(window), "anchor long, block long, id long, start int, again array<int>"), "judged")
    first = F.struct("id", "start") == F.struct("first_id", "first_start")
    repeats = blocks.drop("words").join(
        judged.withColumnsRenamed({"id": "first_id", "start": "first_start"}), ["anchor", "block"]) \
        .withColumn("gone", F.when(first, F.col("again")).otherwise(F.sequence(F.lit(0), F.col("windows") - 1))) \
        .filter(F.size("gone") > 0)
    starts = repeats.select("id", F.explode("gone").alias("nth"), "start") \
        .groupBy("id").agg(F.collect_list(F.col("start") + F.col("nth")).alias("starts"))
    cut = suspects.select("id", "text").join(starts, "id").mapInPandas(
        _keep(window), "id long, n_removed int, kept_sha256 string, kept_text string")
    whole = scanned.select("id", "n_words", "sha256", "same") \
        .join(firsts.withColumnRenamed("id", "first_id"), "same", "left")
    copy = F.col("first_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("first_id"))
    return whole.join(cut, "id", "left").select(
        "id", F.col("n_words").cast("long").alias("n_words"),
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"),
        F.when(copy, F.lit("")).otherwise(F.col("kept_text")).alias("kept_text"))


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a checksum of the rest."""
    return remove_repeats(read_table(spark, folder, "documents")) \
        .select(F.col("id").alias("doc_id"), "n_words", "n_removed", "kept_sha256")
