"""Token counts under a unigram tokenizer, without building the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each character, and dynamic
programming keeps only the best score and its number of pieces. Ties go to the longest last piece
and neighbouring unknown characters count as one token, as the tokenizers library has it.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from hirelens.llm.texts import distinct_words, slices
from hirelens.sources.tables import read_table

VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
# What an unknown character costs below the worst piece.
UNKNOWN_PENALTY = 10.0


def read_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """(piece, score) of a SentencePiece file's ordinary pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]


class PieceCounter:
    """Number of tokens of single words."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.characters = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY

    def count(self, word: str) -> int:
        word = WORD_START + word
        if not self.characters.issuperset(word):
            return self._count_with_unknown(word)
        best, pieces = [0.0] + [-np.inf] * len(word), [0] * (len(word) + 1)
        for end, (length, score) in self.automaton.iter(word):  # the longest piece at each end comes first
            start = end + 1 - length
            score += best[start]
            if score > best[end + 1]:
                best[end + 1], pieces[end + 1] = score, pieces[start] + 1
        return pieces[-1]

    def _count_with_unknown(self, word: str) -> int:
        ending: list[list] = [[] for _ in word]
        for end, piece in self.automaton.iter(word):
            ending[end].append(piece)
        best, pieces, unknown = [0.0] + [-np.inf] * len(word), [0] * (len(word) + 1), [False] * (len(word) + 1)
        for end, letter in enumerate(word):
            for length, score in ending[end]:
                start = end + 1 - length
                if best[start] + score > best[end + 1]:
                    best[end + 1], pieces[end + 1], unknown[end + 1] = best[start] + score, pieces[start] + 1, False
            if letter not in self.characters and best[end] + self.unknown > best[end + 1]:
                best[end + 1], unknown[end + 1] = best[end] + self.unknown, True
                pieces[end + 1] = pieces[end] + (not unknown[end])
        return pieces[-1]


def _counted(vocabulary: Broadcast):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(vocabulary.value)
        for batch in slices(batches, "text"):
            words, codes, offsets = distinct_words(batch.column("text"), lower=False)
            own = np.array([counter.count(w) for w in words.to_pylist()], np.int64)
            total = np.concatenate([[0], np.cumsum(own[codes])]) if len(codes) else np.zeros(1, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total[offsets[1:]] - total[offsets[:-1]])],
                                             names=["doc_id", "n_tokens"])
    return run


def count_tokens(documents: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """(doc_id, n_tokens) of every whole ``text``; words end at ASCII white space.

    A null or empty text has 0 tokens; repeated rows give repeated counts.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    return documents.select("doc_id", "text").mapInArrow(_counted(shared), "doc_id long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document; the tokenizer folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, data_dir, "documents"), read_vocabulary(os.path.join(folder, VOCABULARY_FILE)))
