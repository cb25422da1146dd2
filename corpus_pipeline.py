"""From raw documents to packed training sequences, in five steps.

Toxic documents go first, then near-duplicates, then passages that documents repeat; what
is left is mixed to the target weights of its sources and packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.llm.common import numbered, stored
from rostermill.llm.mixing import mix_sources
from rostermill.llm.near_dedup import near_duplicates
from rostermill.llm.packing import cut_documents, pack_pieces
from rostermill.llm.substring_dedup import remove_repeats
from rostermill.llm.toxicity import fit_toxicity, toxicity_score
from rostermill.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents less likely toxic than not, judged by a classifier trained on the labels.

    Labels that do not show both toxic and clean documents teach nothing; then all documents stay.
    """
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    if not len(model.buckets):
        return docs
    return docs.filter(toxicity_score(model, F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each near-duplicate group, by id; those without an id come last.

    Different texts that share an id are documents of their own; exact repeats of one go.
    """
    rows = numbered(docs)
    others = near_duplicates(rows, id_col="_row").filter("id <> component_id").select(F.col("id").alias("_other"))
    return rows.join(others, F.col("_row") == F.col("_other"), "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that earlier documents hold; what is wholly repeated goes.

    Documents are in order of id, those without one last.  Different texts that share an id are
    documents of their own; exact repeats of one go.
    """
    rows = numbered(docs)
    cut = remove_repeats(rows, id_col="_row").filter("n_removed > 0").select(F.col("id").alias("_cut"),
                                                                          F.col("kept_text").alias("_cut_text"))
    changed = rows.join(cut, F.col("_row") == F.col("_cut"), "left").filter("_cut_text IS NULL OR _cut_text <> ''")
    kept = {"text": F.coalesce("_cut_text", "text")}
    if "n_chars" in docs.columns:
        kept["n_chars"] = F.when(F.col("_cut_text").isNull(), F.col("n_chars")).otherwise(F.char_length("_cut_text"))
    return changed.select(*[kept[c].alias(c) if c in kept else rows[c] for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or thinned to the target weights of their sources."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of every document goes in sequences of 2,048 tokens."""
    pieces = cut_documents(docs, os.environ["TOKENIZER_DIR"])
    return pack_pieces(pieces.select("doc_id", "start", "length", "doc_tokens", F.crc32("ids").alias("ids_crc32")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all steps to the documents of a folder; each step's result is stored for the next."""
    docs = read_table(spark, folder, "documents")
    for name, step in STAGES[:-1]:
        docs = stored(step(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
