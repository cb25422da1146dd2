"""Licence notices in texts, found through a positional index of rare licence words.

Each template is a known passage with a key phrase that must be there word for word.  Of every
template, the words that fewest other templates use are indexed with their positions.  Where
enough of them stand in a text at the right distances, the key phrase is checked in place.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.llm.common import UPPER, let
from rostermill.sources.tables import read_table

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a licence, and the label each stands for.
NAMES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

# Well-known notice passages: label, passage, key phrase inside the passage.
PASSAGES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "free of charge to any person"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
     "for any purpose with or without fee"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "in source and binary forms"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy",
     "except in compliance with the license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license",
     "gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "released into the public domain"),
    ("cc-by", "licensed under cc by", "under cc by"),
    ("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    ("cc-by", "licensed under a creative commons attribution", "creative commons attribution"),
]


@dataclass(frozen=True)
class Template:
    """A passage, its key phrase's place, and the places of the words that are indexed."""
    label: str
    words: tuple[str, ...]
    key: tuple[int, int]
    indexed: tuple[int, ...]
    is_name: bool


def build_templates(names=NAMES, passages=PASSAGES, per_passage: int = 5) -> list[Template]:
    """Templates with their rarest words chosen by inverse template frequency.

    A name is indexed by its one rarest word, so each of its places is found exactly once.
    """
    rows = [(label, text.split(), text.split(), True) for label, text in names]
    rows += [(label, text.split(), key.split(), False) for label, text, key in passages]
    used = Counter(w for _, words, _, _ in rows for w in set(words))
    rarity = {w: log(len(rows) / n) for w, n in used.items()}
    result = []
    for label, words, key, is_name in rows:
        start = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        ranked = sorted(range(len(words)), key=lambda i: (-rarity[words[i]], i))
        result.append(Template(label, tuple(words), (start, start + len(key)),
                               tuple(ranked[:1 if is_name else per_passage]), is_name))
    return result


def license_words(text: Column) -> Column:
    """Words of digits, letters and non-ASCII characters, with A-Z lower-cased."""
    text = F.coalesce(text, F.lit(""))
    # Two capitals outside A-Z have lower-case forms with ASCII letters; they must stay.
    lower = F.when(text.rlike("[İK]"), F.translate(text, UPPER, UPPER.lower())).otherwise(F.lower(text))
    return F.array_remove(F.split(lower, NOT_WORD), "")


def find_templates(words: Column, templates: list[Template]) -> Column:
    """Accepted places in a text: an array of (template, start, share of indexed words found).

    A place counts when more than half of the template's indexed words stand at the right distances
    and its key phrase is complete.
    """
    index: dict[str, list[tuple[int, int]]] = {}
    for number, t in enumerate(templates):
        for place in t.indexed:
            index.setdefault(t.words[place], []).append((number, place))
    postings = F.create_map(*[x for word, found in index.items() for x in (
        F.lit(word), F.array(*[F.struct(F.lit(n).alias("template"), F.lit(p).alias("place")) for n, p in found]))])
    keys = F.array(*[F.array(*map(F.lit, t.words[slice(*t.key)])) for t in templates])
    key_starts = F.array(*[F.lit(t.key[0]) for t in templates])
    needed = F.array(*[F.lit(len(t.indexed)) for t in templates])

    def proposals(hits: Column) -> Column:
        return F.sort_array(F.flatten(F.transform(hits, lambda i: F.transform(
            postings[words[i]], lambda p: F.struct(p["template"].alias("template"), (i - p["place"]).alias("start"))))))

    def accepted(found: Column) -> Column:
        """Equal proposals lie together; a run's length is its number of votes."""
        firsts = F.filter(F.sequence(F.lit(0), F.size(found) - 1), lambda i: (i == 0) | (
            F.get(found, i - 1) != found[i]))
        counted = let(firsts, lambda runs: F.transform(runs, lambda i, k: F.struct(
            found[i]["template"].alias("template"), found[i]["start"].alias("start"),
            ((F.coalesce(F.get(runs, k + 1), F.size(found)) - i) / needed[found[i]["template"]]).alias("share"))))
        return F.filter(counted, lambda p: (p["share"] > 0.5) & (
            p["start"] + key_starts[p["template"]] >= 0) & (
            F.slice(words, F.greatest(p["start"] + key_starts[p["template"]], F.lit(0)) + 1,
                    F.size(keys[p["template"]])) == keys[p["template"]]))
    hits = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: words[i].isin(list(index)))
    none = F.array().cast("array<struct<template:int,start:int,share:double>>")
    return F.when(F.size(words) == 0, none).otherwise(let(hits, lambda h: F.when(F.size(h) == 0, none).otherwise(
        let(proposals(h), accepted))))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_words, the places of licence names, labels and a score.

    n_base counts the places of licence names; first_word and last_word are the smallest and
    largest of their starts.  base_labels come from names, labels from names and passages.  score is
    the largest share of a template's indexed words found, 0 without any.  Null and empty
    texts have no words; every row is judged by itself, so repeated or missing ids do no harm.
    """
    templates = build_templates()
    labels = F.array(*[F.lit(t.label) for t in templates])
    names = sum(t.is_name for t in templates)
    words = docs.select(F.col(id_col).alias("id"), license_words(F.col(text_col)).alias("words"))
    found = words.select("id", F.size("words").cast("long").alias("n_words"),
                         find_templates(F.col("words"), templates).alias("found"))
    base = F.filter("found", lambda p: p["template"] < names)

    def joined(places: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(F.transform(places, lambda p: labels[p["template"]]))), ",")
    return found.withColumn("base", base).select(
        "id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        joined(F.col("base")).alias("base_labels"), joined(F.col("found")).alias("labels"),
        F.coalesce(F.array_max("found.share"), F.lit(0.0)).alias("score"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in every document."""
    return scan_licenses(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
