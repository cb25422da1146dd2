"""Document fingerprints by winnowing: of every window of word-run hashes, the lowest is kept.

Two texts that share a run of WINDOW + GRAM - 1 words share at least one fingerprint, wherever
the run stands; positions tell where.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostermill.llm.common import let, stored, word_array
from rostermill.sources.tables import read_table

GRAM = 4
WINDOW = 6
BLOCK_ROWS = 1024
BLOCK_GROUPS = 100
POINTS = "array<struct<hash:bigint,back:int>>"


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Chosen hashes of a text with their positions: an array of (hash, back), where the word
    run starts at word ``-back``.

    Of equal lowest hashes in a window the rightmost is taken.  A text with fewer than ``gram``
    words has one hash, over all of them; null and blank texts have none.
    """
    def runs(words: Column) -> Column:
        last = F.greatest(F.size(words) - gram, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
            F.xxhash64(*[F.get(words, i + k) for k in range(gram)]).alias("hash"), (-i).alias("back")))

    def lowest(points: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(points) - window + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.array_min(F.slice(points, i, window)))

    def once(points: Column) -> Column:
        # Neighbouring windows mostly choose the same point.
        return F.filter(points, lambda p, i: (i == 0) | (p["back"] != F.get(points, i - 1)["back"]))
    return let(word_array(text), lambda words: F.when(F.size(words) == 0, F.array().cast(POINTS)).otherwise(
        let(let(runs(words), lowest), once)))


def digest(points: Column) -> Column:
    """A short name for a fingerprint: equal for equal hashes at equal positions."""
    return F.lower(F.concat(F.lpad(F.hex(F.xxhash64(points)), 16, "0"),
                            F.lpad(F.hex(F.xxhash64(F.lit(1), points)), 16, "0")))


def likeness(first: Column, second: Column) -> Column:
    """Share of common hashes among all hashes of two fingerprints; two empty ones are alike."""
    a, b = first["hash"], second["hash"]
    every = F.size(F.array_union(a, b))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / every)


def id_blocks(docs: DataFrame) -> Column:
    """The block of a row's id; blocks follow each other in id order and hold similar numbers of rows.

    Bounds are quantiles of the ids, at most BLOCK_GROUPS squared, in groups: a row finds its group
    first, then its place in the group.  Rows without an id are in the first block.
    """
    blocks = min(docs.count() // BLOCK_ROWS + 1, BLOCK_GROUPS ** 2)
    cuts = docs.select(F.col("id").cast("double")).approxQuantile(
        "id", [i / blocks for i in range(1, blocks)], 1 / (4 * blocks)) if blocks > 1 else []
    # Doubles near the ends of the 64-bit range may lie just outside it.
    cuts = sorted({min(max(int(c), -2 ** 63), 2 ** 63 - 1) for c in cuts})
    groups = [cuts[i:i + BLOCK_GROUPS] for i in range(0, len(cuts), BLOCK_GROUPS)] or [[]]
    bounds = F.from_json(F.lit(str(groups)), "array<array<bigint>>")

    def reached(found: Column) -> Column:
        return F.size(F.filter(found, lambda bound: bound <= F.col("id")))
    group = F.greatest(F.size(F.filter(bounds, lambda g: F.get(g, 0) <= F.col("id"))) - 1, F.lit(0))
    return let(group, lambda g: g * (BLOCK_GROUPS + 1) + reached(F.get(bounds, g))).cast("long")


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text``, the text of the row with the next higher id; the last gets the first's.

    ``docs`` has id and text.  Rows without an id come first, and rows of equal ids follow
    each other in text order.  Rows are dealt into blocks by quantiles of the id, so no task sorts
    the whole table, wherever the ids lie; only the last row of a block looks up the next block's first row.
    """
    blocked = docs.withColumn("block", id_blocks(docs))
    order = [F.col("id").asc_nulls_first(), F.col("text").asc_nulls_first()]
    heads = blocked.groupBy("block").agg(F.min("id").alias("head"))
    in_order = Window.orderBy("block")
    before = F.coalesce(F.lag("block").over(in_order), F.max("block").over(Window.partitionBy()))
    heads = stored(heads.withColumn("before", before), "block-heads")
    openers = docs.join(heads, docs.id.eqNullSafe(heads["head"])).groupBy("before") \
        .agg(F.min(F.struct(F.col("text").isNotNull().alias("known"), "text"))["text"].alias("opener"))
    in_block = Window.partitionBy("block").orderBy(*order)
    led = blocked.withColumn("led", F.lead(F.struct("text")).over(in_block))
    ends = (F.col("block") == F.col("before")) & F.col("led").isNull()
    return led.join(openers, ends, "left") \
        .withColumn("next_text", F.when(F.col("led").isNull(), F.col("opener")).otherwise(F.col("led.text"))) \
        .drop("block", "led", "before", "opener")


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited form whose second half comes from the
    next document, with how alike they are."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), text.alias("text"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), (F.col("n_chars") - half).cast("int")),
                      F.substring(F.col("next_text"), F.lit(1), half))
    pairs = with_next_text(docs).withColumn("n_chars", F.char_length("text").cast("long")) \
        .withColumn("edited", edited)
    marked = pairs.select("id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                          fingerprint(F.col("text")).alias("own"), fingerprint(F.col("edited")).alias("other"),
                          fingerprint(F.col("next_text")).alias("following"))
    return marked.select(
        F.col("id").alias("doc_id"), "n_chars", "edited_sha256", digest(F.col("own")).alias("fingerprint"),
        digest(F.col("other")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("other")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"))
