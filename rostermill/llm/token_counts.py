"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each character; a
Viterbi recursion carries only the best score and its number of pieces.  Counts equal
those of the tokenizer itself, ties included.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from math import log

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.sources.tables import read_table

BLANK = "▁"
# A character outside the vocabulary scores this much less than the rarest piece.
UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 500_000


def load_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece file with log-probabilities.

    The file ranks its pieces by frequency; a piece of rank r gets the weight 1 / (r + 1).
    """
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), -log(i + 1.0)) for i in range(model.get_piece_size())]


class PieceCounter:
    """Counts the pieces of the best segmentation; unknown characters count as their UTF-8 bytes."""

    def __init__(self, vocabulary: list[tuple[str, float]]) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Pieces of one word, whose first character is the blank mark.

        Matches that end at a character come longest first, and only a higher score replaces an
        earlier one, so of equal segmentations the one with the longest last piece wins.
        """
        scores, counts = [0.0] * (len(word) + 1), [0] * (len(word) + 1)
        matches = self.automaton.iter(word)
        end, piece = next(matches, (len(word), None))
        for at in range(len(word)):
            best, count, single = None, 0, False
            while end == at:
                length, score = piece
                single |= length == 1
                score += scores[at + 1 - length]
                if best is None or score > best:
                    best, count = score, counts[at + 1 - length] + 1
                end, piece = next(matches, (len(word), None))
            if not single and (best is None or self.unknown + scores[at] > best):
                best = self.unknown + scores[at]
                count = counts[at] + len(word[at].encode("utf-8", "surrogatepass"))
            scores[at + 1], counts[at + 1] = best, count
        return counts[-1]

    def count(self, text: str | None) -> int:
        """Pieces of a text, word by word; every blank begins a new word.  Null and empty: none."""
        if not text:
            return 0
        total = 0
        for word in text.replace(BLANK, " ").removeprefix(" ").split(" "):
            if (pieces := self.known.get(word)) is None:
                pieces = self.count_word(BLANK + word)
                if len(self.known) >= REMEMBERED_WORDS:
                    self.known.clear()
                if len(word) < 100:
                    self.known[word] = pieces
            total += pieces
        return total


def count_tokens(docs: DataFrame, vocabulary_path: str, text_col: str = "text",
                 count_col: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each text as ``count_col``; a column of that name is replaced.

    Null and empty texts have none.  All rows and other columns stay as they are.
    """
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(load_vocabulary(vocabulary_path))
        for texts in batches:
            yield pd.Series(np.fromiter(map(counter.count, texts), dtype=np.int64, count=len(texts)))
    return docs.withColumn(count_col, count(F.col(text_col)))


def counted_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Characters and tokens of every document.

    ``tokenizer_dir`` holds the vocabulary files; without it, the environment variable
    TOKENIZER_DIR names the folder.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, path).select(
        "doc_id", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"), "n_tokens")
