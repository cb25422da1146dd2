"""Mix sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostermill.llm.common import stored, word_array
from rostermill.sources.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   cap: float = 2.0) -> DataFrame:
    """Target size of each source: one row per source with source_size and target.

    ``sizes`` has source and size.  Sources take the weights in turn, in code point
    order with null last, and share ``share`` times all sizes; no target exceeds
    ``cap`` times its source, and what is cut off goes to the others by weight.

    With sources sorted by cap per weight, the common level that exhausts the budget is
    the highest of the levels reached by filling the first sources to their caps.
    The table has one row per source, so its windows stay small.
    """
    totals = sizes.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = totals.withColumn("weight", F.array(*map(F.lit, weights))[turn]) \
        .withColumn("most", F.col("source_size") * F.lit(float(cap)))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    filled = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    return weighed.withColumn("level", (budget - filled) / open_weight) \
        .withColumn("level", F.max("level").over(everything)) \
        .select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def copies(rate: Column, key: Column, seed: int) -> Column:
    """Whole copies of a rate plus one more with probability equal to its fraction.

    The draw is a hash of the key and the seed, so every run gives the same copies.
    """
    draw = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def plan_mix(docs: DataFrame, seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source", **options) -> DataFrame:
    """How often the mix takes each document: ``row`` (the input row), size, source_size,
    target and copies.

    Size is the number of words.  Null and empty texts have size 0; a null source is a
    source of its own, sorted last; rows with the same id share one draw.  The input
    row is kept whole in ``row``, so its column names cannot clash.  An empty table gives no rows.
    """
    size = F.size(word_array(F.col(text_col))).cast("long")
    totals = docs.select(F.col(source_col).alias("source"), size.alias("size")) \
        .groupBy("source").agg(F.sum("size").alias("size"))
    targets = stored(source_targets(totals, **options), "mix-targets")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), size.alias("size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return rows.join(targets, F.col(f"row.{source_col}").eqNullSafe(F.col("source"))) \
        .select("row", "size", "source_size", "target",
                copies(rate, F.col(f"row.{id_col}"), seed).alias("copies"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents: each input row as often as the mix takes it, same columns."""
    often = F.explode(F.array_repeat(F.lit(1), F.col("copies")))
    return plan_mix(docs, **options).select("row", often.alias("copy")).select("row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes of every document, beside its source's size and target."""
    planned = plan_mix(read_table(spark, folder, "documents"))
    return planned.select("row.doc_id", "size", "source_size", "target",
                          (F.col("size") * F.col("copies")).alias("taken"))
