"""Link documents whose shingle sets overlap enough, counting overlaps fragment by fragment.

All shingles have one global order.  It is cut into fragments, and so is every document's sorted
set; the overlap of two documents is the sum of what they share in each fragment.  So no task
compares whole sets, and a long document is spread over several rows.

Which documents to compare follows from their rarest shingles: two similar sets must share one of
them.  Large groups of similar documents are first joined through leaders, so that only pairs
across groups remain to be compared, and no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from rostermill.llm.common import numbered, stored
from rostermill.llm.near_dedup import components, shingle_set
from rostermill.sources.tables import read_table

FRAGMENTS = 8
# Fragments compared first: most pairs differ so much there that the others need not be read.
FIRST_FRAGMENTS = 2
# Slots in which shingles are counted, to tell rare from frequent.
COUNT_SLOTS = 1 << 18
# After the first leaders, more are asked while this many pairs per shared rare shingle are left, and halve.
PAIRS_PER_KEY = 4
# Leaders that documents of one group meet in a round.
LEADERS = 8


def _signatures(width: int):
    """Each text's number of shingles and a digest of its set; then, once per task, how many of its
    shingles fall into each slot."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNT_SLOTS, dtype=np.int64)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                own = shingle_set(text, width)
                np.add.at(counts, (own % np.uint64(COUNT_SLOTS)).astype(np.int64), 1)
                rows.append((len(own), xxh3_128_digest(own.tobytes()) if len(own) else None))
            yield pd.DataFrame(rows, columns=["size", "same"]).assign(
                id=batch["id"].to_numpy(), name=batch["name"].astype("Int64").to_numpy(), slot=None, n=None)
        held = np.flatnonzero(counts)
        yield pd.DataFrame({"slot": held, "n": counts[held]}).assign(id=None, name=None, size=None, same=None)
    return sign


def slot_sizes(signed: DataFrame) -> np.ndarray:
    """How often shingles occur per slot, on a logarithmic scale: a table of fixed size."""
    counts = signed.filter("slot IS NOT NULL").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    slots = np.zeros(COUNT_SLOTS, dtype=np.uint16)
    slots[counts["slot"].to_numpy()] = np.log2(counts["n"].to_numpy()) * 1000
    return slots


def _rarest(slots: np.ndarray, width: int, percent: int):
    """Size and digest of each text's set, and its rarest shingles, rarest first: as many as a similar
    set could lack, and one."""
    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                own = shingle_set(text, width)
                order = np.lexsort((own, slots[(own % np.uint64(COUNT_SLOTS)).astype(np.int64)]))
                rows.append((len(own), xxh3_64_intdigest(own.tobytes()) - 2 ** 63,
                             own[order[:len(own) * (100 - percent) // 100 + 1]].view(np.int64)))
            yield pd.DataFrame(rows, columns=["size", "set", "rarest"]).assign(id=batch["id"].to_numpy())
    return pick


def _fragments(width: int):
    """Each text's sorted shingles, cut at fixed places of the global order."""
    bounds = np.arange(1, FRAGMENTS, dtype=np.uint64) * np.uint64(2 ** 64 // FRAGMENTS)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch[at:at + 500]
                sets = [shingle_set(t, width) for t in part["text"]]
                cuts = [[f.view(np.int64) for f in np.split(s, np.searchsorted(s, bounds))] for s in sets]
                yield pd.DataFrame({"id": part["id"], "size": [len(s) for s in sets],
                                    "early": [c[:FIRST_FRAGMENTS] for c in cuts],
                                    "late": [c[FIRST_FRAGMENTS:] for c in cuts]})
    return cut


def _compared(pairs: DataFrame, sets: DataFrame, part: str, fragments: int) -> DataFrame:
    """The pairs with ``common``, increased by what they share in these fragments, and ``rest``, what they
    could still share in others."""
    cut = sets.select("id", "size", F.posexplode(part).alias("fragment", "shingles")).repartition("id", "fragment")

    def of(x):
        return cut.select(F.col("id").alias(x), "fragment", F.col("size").alias(f"size_{x}"), F.col("shingles").alias(f"of_{x}"))

    left = [F.first(f"size_{x}") - F.sum(F.size(f"of_{x}")) for x in "ab"]
    return pairs.withColumn("fragment", F.explode(F.sequence(F.lit(0), F.lit(fragments - 1)))) \
        .join(of("a"), ["a", "fragment"]).join(of("b"), ["b", "fragment"]).groupBy("a", "b").agg(
            (F.first("common") + F.sum(F.size(F.array_intersect("of_a", "of_b")))).alias("common"),
            F.least(*left).alias("rest"), F.first(F.col("size_a") + F.col("size_b")).alias("both"))


def linked_pairs(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) similar enough: overlaps are counted per fragment and summed per pair.

    Only documents that occur in a pair are read in full.  Pairs that could not be similar even if they
    shared everything after the first fragments are dropped before the others are compared.
    """
    # Stored, so that the planner knows its size before it decides whether to shuffle the texts.
    named = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared")
    sets = stored(texts.join(named, "id", "left_semi").mapInPandas(
        _fragments(width), "id long, size long, early array<array<long>>, late array<array<long>>"), "fragments")
    early = _compared(pairs.withColumn("common", F.lit(0).cast("long")), sets, "early", FIRST_FRAGMENTS)
    likely = stored(early.filter((F.col("common") + F.col("rest")) * (100 + percent) >= F.col("both") * percent)
                    .select("a", "b", "common"), "likely-pairs")
    left = stored(likely.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared")
    return _compared(likely, sets.join(left, "id", "left_semi"), "late", FRAGMENTS - FIRST_FRAGMENTS) \
        .filter(F.col("common") * (100 + percent) >= F.col("both") * percent).select("a", "b")


def _close(x: str, y: str, percent: int):
    """Whether two sets can be similar, by their sizes and by what follows a common shingle."""
    left = F.least(F.col(f"{x}.size") - F.col(f"{x}.place"), F.col(f"{y}.size") - F.col(f"{y}.place"))
    return left * (100 + percent) >= (F.col(f"{x}.size") + F.col(f"{y}.size")) * percent


def _early(percent: int):
    """Whether a shingle stands early enough to be the first that two sets of equal size share."""
    return F.col("place") * (100 + percent) <= F.col("size") * (100 - percent)


def _pairs_with_leaders(keys: DataFrame, percent: int, turn: int) -> DataFrame:
    """Each document with a leader for each of its rare shingles, if that lies in another group.

    A leader is of similar size, and of such documents the one with the fewest shingles that are
    rarer still: least edited, it resembles most of the others.
    """
    keys = keys.filter(_early(percent)).withColumn("class", F.floor(F.log("size") / F.log(F.lit(100 / percent)) + F.lit(turn / 2)))
    leaders = keys.groupBy("shingle", "class").agg(F.min_by(
        F.struct("id", "label", "size", "place"),
        F.struct("place", F.xxhash64("id", F.pmod("shingle", F.lit(LEADERS)), F.lit(turn)))).alias("y"))
    return keys.alias("x").join(leaders, ["shingle", "class"]) \
        .filter((F.col("x.label") != F.col("y.label")) & _close("x", "y", percent)) \
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def _pairs_across_groups(keys: DataFrame, percent: int) -> DataFrame:
    return keys.alias("x").join(keys.alias("y"), "shingle") \
        .filter((F.col("x.label") < F.col("y.label")) & _close("x", "y", percent)) \
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def _still_mixed(keys: DataFrame, percent: int) -> DataFrame:
    """Rare shingles that documents of several groups share, with about how many pairs across
    groups they leave to compare."""
    per_group = keys.groupBy("shingle", "label").agg(F.count_if(_early(percent)).alias("n"))
    return per_group.groupBy("shingle").agg(
        F.count("*").alias("groups"), ((F.sum("n") ** 2 - F.sum(F.col("n") ** 2)) / 2).alias("pairs")) \
        .filter("groups > 1").select("shingle", "pairs")


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: id, n_shingles and component_id, the smallest id that links reach.

    Two documents are linked when 100 times the shingles they share (runs of ``width`` words, A-Z
    lower-cased) are at least ``percent`` times those that either has.  The result is exact.

    A text with fewer words is one shingle; null and blank texts have none and are linked with
    nothing.  Exact repeats of a row are one document; different texts that share an id, or have none,
    are documents of their own.  Missing ids count as the largest: they name a component only if all its
    documents lack an id.  An empty table gives no rows; other columns are not read.
    """
    texts = numbered(docs.select(F.col(id_col).cast("long").alias("name"), F.col(text_col).alias("text")),
                     "name", number="id")
    signed = stored(texts.mapInPandas(
        _signatures(width), "id long, name long, size long, same binary, slot int, n long"), "signatures")
    rows = signed.filter("slot IS NULL")
    # Equal sets are one class, so copies never multiply; its first document stands for it.
    classes = stored(rows.filter("same IS NOT NULL").groupBy("same").agg(
        F.min(F.struct("id", "name")).alias("head"), F.first("size").alias("size")).select("same", "head.*", "size"), "classes")
    heads = stored(classes.select("id"), "class-heads")
    rare = texts.mapInPandas(_rarest(slot_sizes(signed), width, percent), "id long, size long, set long, rarest array<long>") \
        .select("id", "size", "set", F.posexplode("rarest").alias("place", "shingle"))
    # Most rare shingles occur in one set only; they go before the others are matched with anything.
    holders = Window.partitionBy("shingle")
    shared = rare.withColumn("mixed", F.min("set").over(holders) < F.max("set").over(holders)).filter("mixed")
    keys = stored(shared.join(heads, "id", "left_semi").select("shingle", "id", "size", "place", F.col("id").alias("label")),
                  "rare-shingles")
    groups = stored(keys.select("id", "label").distinct(), "groups")
    most, left, turn, tested = PAIRS_PER_KEY * keys.count(), float("inf"), 0, None
    while left > most:
        turn, before = turn + 1, left
        pairs = stored(_pairs_with_leaders(keys, percent, turn), "pairs")
        tested = pairs if tested is None else tested.union(pairs)
        groups = _merged(groups, linked_pairs(pairs, texts, width, percent))
        keys = keys.drop("label").join(groups, "id")
        open_keys = stored(_still_mixed(keys, percent), "open-keys")
        keys = stored(keys.join(open_keys.select("shingle"), "shingle"), "rare-shingles")
        left = open_keys.agg(F.coalesce(F.sum("pairs"), F.lit(0))).first()[0]
        if left > before / 2:
            break
    # Whatever still shares a rare shingle across groups is compared, so no link is lost.
    pairs = stored(_pairs_across_groups(keys, percent).join(tested, ["a", "b"], "left_anti"), "pairs")
    groups = _merged(groups, linked_pairs(pairs, texts, width, percent))
    placed = classes.join(groups, "id", "left").withColumn("label", F.coalesce("label", "id"))
    heads = placed.groupBy("label").agg(F.min(F.struct("id", "name"))["name"].alias("component_id"))
    of_class = placed.join(heads, "label").select("same", "component_id")
    return rows.join(of_class, "same", "left").select(
        F.col("name").alias("id"), F.col("size").alias("n_shingles"),
        F.when(F.col("same").isNull(), F.col("name")).otherwise(F.col("component_id")).alias("component_id"))


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after joining those that links connect."""
    joined = components(links.join(groups.selectExpr("id AS a", "label AS label_a"), "a")
                        .join(groups.selectExpr("id AS b", "label AS label_b"), "b")
                        .select(F.col("label_a").alias("a"), F.col("label_b").alias("b")))
    return stored(groups.join(joined.selectExpr("node AS label", "label AS merged"), "label", "left")
                  .select("id", F.coalesce("merged", "label").alias("label")), "groups")


def joined_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component by links of at least 80 percent of common five-word shingles."""
    return similar_groups(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
