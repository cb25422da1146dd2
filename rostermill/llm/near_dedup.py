"""Near-duplicate documents by min-max hashing.

Each hash permutation gives two signature values, its minimum and its maximum over a
document's shingles, so half the hash evaluations fill the same number of bands.
Documents that share a band are candidates; a link is made only after the full
shingle sets are compared.  Linked documents form components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from rostermill.llm.common import stored
from rostermill.sources.tables import read_table

PERMUTATIONS = 100
BAND_ROWS = 5
# Slots in which the shingles of undecided documents are counted, to tell rare from frequent.
COUNT_SLOTS = 1 << 20


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words, with A-Z lower-cased.

    A text with fewer words is one shingle; a null or blank text has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(width, len(words))
    if not width:
        return hashes
    runs = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        runs = mix64(runs + hashes[k:len(words) - width + 1 + k])
    return np.unique(runs)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of all bands of a non-empty shingle set's min-max signature."""
    factors = mix64(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, dtype=np.uint64)
    high = np.zeros(PERMUTATIONS, dtype=np.uint64)
    for start in range(0, len(shingles), 2048):
        ranked = factors[:, None] * shingles[None, start:start + 2048]
        np.minimum(low, ranked.min(axis=1), out=low)
        np.maximum(high, ranked.max(axis=1), out=high)
    bands = np.concatenate([low, high]).reshape(-1, BAND_ROWS)
    keys = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        keys = mix64(keys * np.uint64(31) + column)
    return keys.view(np.int64)


def _signatures(width: int):
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, width) for t in batch["text"]]
            yield pd.DataFrame({
                "id": batch["id"], "n_shingles": [len(s) for s in sets],
                "same": [xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "bands": [band_keys(s) if len(s) else None for s in sets]})
    return sign


def _shingle_sets(width: int):
    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch[start:start + 500]
                yield pd.DataFrame({"id": part["id"], "shingles": [
                    shingle_set(t, width).view(np.int64) for t in part["text"]]})
    return collect


def components(edges: DataFrame, rounds: int | None = None) -> DataFrame:
    """The group of every node of a graph: one row per node, nodes of a group share ``label``.

    ``edges`` has a and b.  Each round lets every node join its neighbour of lowest rank,
    under a new random ranking, and keeps only the edges between the groups so formed, so
    long chains and large stars both shrink quickly.  With ``rounds`` it stops early: nodes of
    one label are connected, but connected ones may still have several labels.  Joins are by
    sorting: the many small tables would otherwise each be held by the driver for a broadcast.
    """
    edges = stored(edges.filter("a <> b").distinct(), "edges")
    nodes = edges.selectExpr("a AS node").union(edges.selectExpr("b")).distinct() \
        .withColumn("label", F.col("node"))
    turn = 0
    while turn != rounds and not edges.isEmpty():
        turn += 1
        both = edges.union(edges.selectExpr("b", "a"))
        joined = both.groupBy(F.col("a").alias("old")).agg(
            F.min_by("b", F.xxhash64("b", F.lit(turn))).alias("near")) \
            .select("old", F.when(F.xxhash64("near", F.lit(turn)) < F.xxhash64("old", F.lit(turn)),
                                  F.col("near")).otherwise(F.col("old")).alias("new"))
        joined = stored(joined, "joined")
        ends = [joined.selectExpr(f"old AS {x}", f"new AS new_{x}").hint("merge") for x in "ab"]
        edges = stored(edges.join(ends[0], "a").join(ends[1], "b").filter("new_a <> new_b")
                       .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b").distinct(), "edges")
        nodes = stored(nodes.join(joined.withColumnRenamed("old", "label").hint("merge"), "label", "left")
                       .select("node", F.coalesce("new", "label").alias("label")), "nodes")
    return nodes


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    first = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(first, "a").join(second, "b") \
        .withColumn("common", common) \
        .filter(F.col("common") * 100 >= (F.size("of_a") + F.size("of_b") - F.col("common")) * percent) \
        .select("a", "b")


def _with_leader(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs of a document and a random leader of its band that lie in different groups and are
    close enough in size to be similar: the larger set bounds the union."""
    leaders = placed.groupBy("band").agg(
        F.min_by(F.struct("id", "label", "size"), F.xxhash64("id", "band")).alias("other"))
    close = F.least("size", "other.size") * 100 >= F.greatest("size", "other.size") * percent
    return placed.join(leaders, "band").filter(close & (F.col("label") != F.col("other.label"))) \
        .select(F.least("id", "other.id").alias("a"), F.greatest("id", "other.id").alias("b")).distinct()


def _rarest_shingles(slots: np.ndarray, percent: int):
    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch[start:start + 500]
                rarest = []
                for own in map(np.asarray, part["shingles"]):
                    order = np.lexsort((own, slots[own % COUNT_SLOTS]))
                    rarest.append(own[order[:len(own) * (100 - percent) // 100 + 1]])
                taken = [len(r) for r in rarest]
                yield pd.DataFrame({
                    "id": np.repeat(part["id"].to_numpy(), taken), "label": np.repeat(part["label"].to_numpy(), taken),
                    "size": np.repeat(part["shingles"].map(len).to_numpy(), taken),
                    "place": np.concatenate([np.arange(n) for n in taken]), "shingle": np.concatenate(rarest)})
    return pick


def _sharing_rare(undecided: DataFrame, percent: int) -> DataFrame:
    """All pairs of different groups that can still be similar: with all sets sorted alike, rare
    shingles first, similar ones share a shingle near their start, early enough for what follows
    to make up the overlap.

    ``undecided`` has id, label and shingles.  Any common order is exact; the counts, held in
    a table of fixed size, only make it selective.
    """
    counts = undecided.select(F.explode("shingles").alias("shingle")) \
        .groupBy(F.pmod("shingle", F.lit(COUNT_SLOTS)).cast("int").alias("slot")) \
        .agg(F.least(F.lit(255), F.round(F.log2(F.count("*")) * 8)).cast("short").alias("size")).toArrow()
    slots = np.zeros(COUNT_SLOTS, dtype=np.uint8)
    slots[counts["slot"].to_numpy()] = counts["size"].to_numpy()
    rare = stored(undecided.mapInPandas(_rarest_shingles(slots, percent),
                                        "id long, label long, size long, place long, shingle long"), "rare-shingles")
    across = rare.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high")) \
        .filter("low <> high").select("shingle")
    rare = rare.join(across, "shingle")
    overlap = F.least(F.expr("x.size - x.place"), F.expr("y.size - y.place"))
    return rare.alias("x").join(rare.alias("y"), "shingle") \
        .filter((F.col("x.label") < F.col("y.label"))
                & (overlap * (100 + percent) >= (F.col("x.size") + F.col("y.size")) * percent)) \
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def _merged(groups: DataFrame, links: DataFrame, rounds: int | None = None) -> DataFrame:
    """The groups after joining those that links connect, at least in part if ``rounds`` are given."""
    joined = components(
        links.join(groups.selectExpr("id AS a", "label AS label_a"), "a")
        .join(groups.selectExpr("id AS b", "label AS label_b"), "b")
        .select(F.col("label_a").alias("a"), F.col("label_b").alias("b")), rounds)
    return stored(groups.join(joined.selectExpr("node AS label", "label AS merged"), "label", "left")
                  .select("id", "size", F.coalesce("merged", "label").alias("label")), "groups")


def _mixed(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Documents in the bands that still hold several groups."""
    placed = members.select("id", "band").join(groups, "id")
    mixed = placed.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    return placed.join(mixed.filter("low <> high").select("band"), "band")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: id, n_shingles and component_id, the smallest id in reach.

    Two documents are linked when their shingle sets (runs of ``width`` words) have at least
    ``percent`` percent of their union in common.  At that similarity a pair shares none of
    the 40 bands once in millions of cases.

    Equal sets are one class from the start, so copies never multiply.  Documents are first
    compared with one leader of their fullest band, then with one of each band that still holds
    several groups; this joins large groups at a cost that grows with the number of documents.
    What then still shares a band across groups is compared wherever two sets share a rare
    shingle, which loses no link.

    Null and blank texts are linked with nothing.  Rows without an id have no component; rows that repeat an id are one document.
    An empty table gives no rows; other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = stored(texts.mapInPandas(
        _signatures(width), "id long, n_shingles long, same binary, bands array<long>"), "signatures")
    classes = stored(signed.filter("same IS NOT NULL AND id IS NOT NULL").groupBy("same")
                     .agg(F.min("id").alias("id")), "classes")
    banded = signed.join(classes.select("id"), "id", "left_semi") \
        .select("id", "n_shingles", F.explode("bands").alias("band")).distinct()
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    members = stored(banded.join(shared, "band"), "band-members")
    held = members.groupBy("id").agg(F.max("n_shingles").alias("size"),
                                     F.max_by("band", F.struct("n", "band")).alias("band"))
    sets = stored(texts.join(held.select("id"), "id", "left_semi").dropDuplicates(["id"])
                  .mapInPandas(_shingle_sets(width), "id long, shingles array<long>"), "shingle-sets")
    fullest = stored(held.withColumn("label", F.col("id")), "fullest-bands")
    # The second join completes what the first leaves.
    links = stored(_linked(_with_leader(fullest, percent), sets, percent), "links")
    groups = _merged(fullest.drop("band"), links, rounds=3)
    more = stored(_linked(_with_leader(_mixed(members, groups), percent), sets, percent), "links")
    groups = _merged(groups, links.union(more))
    undecided = _mixed(members, groups).select("id", "label").distinct().join(sets, "id")
    groups = _merged(groups, _linked(_sharing_rare(undecided, percent), sets, percent))
    smallest = groups.groupBy("label").agg(F.min("id").alias("component_id"))
    heads = groups.join(smallest, "label").select("id", "component_id")
    of_class = classes.join(heads, "id", "left") \
        .select("same", F.coalesce("component_id", "id").alias("component_id"))
    return signed.select("id", "n_shingles", "same").join(of_class, "same", "left") \
        .select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's near-duplicate component by two-word shingles, and whether it stays."""
    found = near_duplicates(read_table(spark, folder, "documents"), width=2)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
