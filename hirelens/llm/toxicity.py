"""Toxicity of whole texts from a learned lexicon, its misspellings and the words around each hit.

Terms that mark toxic documents are learned from labels and kept in a trie. A Levenshtein automaton
of each unknown word is run through the trie to find terms one edit away. A hit counts less where the
words around it quote somebody and more where they address the reader.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.near_duplicates import minima, shingle_sets, universal_hashes
from hirelens.llm.samples import held_out, sample_by
from hirelens.llm.storage import stored
from hirelens.llm.texts import distinct_words, slices
from hirelens.sources.tables import read_table

# Labelled documents of each class that the lexicon and the score are fitted on.
FIT_DOCUMENTS = 8000
# Shingle minima by which near copies among them are told.
COPY_MARKS = 4
# A term must occur in this share of toxic documents, so many times as often there as in the others,
# and be so unlikely by chance (as a log-likelihood ratio).
TERM_SHARE, TERM_LIFT, TERM_EVIDENCE = 0.005, 10.0, 14.0
REJECT_FROM = 0.3
# Letters of word beginnings that may mark toxic documents whatever the ending, as in inflected languages;
# a beginning must occur in this many times the toxic documents of its most frequent word.
STEM_LETTERS, STEM_SPREAD = (5, 4), 2.0
# Shorter terms are matched exactly only.
FUZZY_LENGTH = 5
MISSPELLED, QUOTED, ADDRESSED = 0.6, 0.25, 1.25
# Words on each side of a hit that tell quotation from abuse.
WINDOW = 6
EDGES = ".,;:!?\"'()[]{}<>|#$%&*_~=+/\\-–—…“”„‘’«»"
# Words that report speech, and words that address the reader, in the corpus's languages.
REPORTING = "said says wrote writes called calls quoted quote quotes dit écrit appelle cite sagte schrieb nannte zitat dijo escribió llamó cita".split()
ADDRESSING = "you your you're u ur yourself tu toi vous ton votre du dich dein ihr euch tú te usted eres".split()


class LevenshteinAutomaton:
    """The strings within ``edits`` edits of ``word``.

    A state holds one bit set per number of edits used: the places of the word reached with them.
    """

    def __init__(self, word: str, edits: int = 1):
        self.end, self.edits, self.places = 1 << len(word), edits, {}
        for i, letter in enumerate(word):
            self.places[letter] = self.places.get(letter, 0) | 1 << i

    def start(self) -> tuple[int, ...]:
        return tuple((2 << used) - 1 for used in range(self.edits + 1))

    def step(self, state: tuple[int, ...], letter: str) -> tuple[int, ...]:
        """The state after ``letter``; all zeros if no string within reach goes on with it."""
        here, fewer, fewer_after, after = self.places.get(letter, 0), 0, 0, []
        for reached in state:
            # Match the letter, add it, replace one by it, or leave one of the word out.
            fewer_after = (reached & here) << 1 | fewer | fewer << 1 | fewer_after << 1
            after.append(fewer_after & (self.end << 1) - 1)
            fewer = reached
        return tuple(after)

    def accepts(self, state: tuple[int, ...]) -> bool:
        return any(reached & self.end for reached in state)


class Lexicon:
    """Weighted terms in a trie and weighted word beginnings, found exactly or one edit away.

    ``ordinary`` words are known from clean documents and no misspellings, whatever they resemble.
    """

    def __init__(self, weights: dict[str, float], ordinary: frozenset = frozenset(),
                 stems: dict[str, float] | None = None):
        self.weights, self.ordinary, self.stems, self.trie = weights, ordinary, stems or {}, {}
        # With one edit, a term's first or second half stays as it is: by length of word and half.
        long = {s: w for s, w in self.stems.items() if len(s) >= FUZZY_LENGTH}
        self.beginnings = Lexicon(long) if long else None
        self.heads: dict[int, dict[int, set]] = {}
        self.tails: dict[int, dict[int, set]] = {}
        for term in weights:
            if len(term) >= FUZZY_LENGTH:
                node, half = self.trie, len(term) // 2
                for letter in term:
                    node = node.setdefault(letter, {})
                node[""] = term
                for size in range(len(term) - 1, len(term) + 2):
                    self.heads.setdefault(size, {}).setdefault(half, set()).add(term[:half])
                    self.tails.setdefault(size, {}).setdefault(len(term) - half, set()).add(term[half:])

    def near(self, word: str) -> str | None:
        """The heaviest term one edit away from ``word``, the first in order if several are."""
        if not (any(word[:k] in s for k, s in self.heads.get(len(word), {}).items())
                or any(word[-k:] in s for k, s in self.tails.get(len(word), {}).items())):
            return None
        automaton, found = LevenshteinAutomaton(word), []
        todo = [(self.trie, automaton.start())]
        while todo:
            node, states = todo.pop()
            if "" in node and automaton.accepts(states):
                found.append(node[""])
            for letter, child in node.items():
                if letter and any(after := automaton.step(states, letter)):
                    todo.append((child, after))
        return min(found, key=lambda t: (-self.weights[t], t), default=None)

    def resembled(self, word: str) -> float:
        """Weight of the heaviest term one edit away from ``word``, or beginning so near to its own; else 0."""
        term = self.near(word)
        found = [self.weights[term]] if term else []
        if self.beginnings:
            sizes = {n + k for n in STEM_LETTERS if n >= FUZZY_LENGTH for k in (-1, 0, 1)}
            stems = {self.beginnings.near(word[:n]) for n in sizes if n <= len(word)} - {None}
            found += [self.stems[s] for s in stems]
        return max(found, default=0.0)

    def weight(self, word: str) -> float:
        if word in self.weights:
            return self.weights[word]
        for letters in STEM_LETTERS:
            if word[:letters] in self.stems:
                return self.stems[word[:letters]]
        return 0.0 if word in self.ordinary else MISSPELLED * self.resembled(word)


def terms_of(words: pa.StringArray) -> pa.StringArray:
    """Lower-case words without punctuation at their ends."""
    return pc.utf8_trim(pc.utf8_lower(words), EDGES)


def _around(flags: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether any flag is set from place a up to b."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[b] > total[a]


def abuse(lexicon: Lexicon, texts: pa.Array) -> np.ndarray:
    """Summed weight of each text's hits after looking at the words around them."""
    words, codes, offsets = distinct_words(texts)
    terms = terms_of(words).dictionary_encode()
    names = terms.dictionary.to_pylist()
    of_word = terms.indices.to_numpy()
    weight = np.array([lexicon.weight(t) for t in names] or [0.0])[of_word]
    hits = np.flatnonzero(weight[codes] > 0) if len(codes) else np.zeros(0, np.int64)
    text = np.searchsorted(offsets, hits, side="right") - 1
    first, last = np.maximum(hits - WINDOW, offsets[text]), np.minimum(hits + WINDOW + 1, offsets[text + 1])
    marks = pc.match_substring_regex(words, "[\"“”„«»]").to_numpy(zero_copy_only=False)[codes]
    listed = [pc.is_in(terms.dictionary, pa.array(x)).to_numpy(zero_copy_only=False)[of_word][codes]
              for x in (REPORTING, ADDRESSING)]
    quoted = _around(marks, first, hits + 1) & _around(marks, hits, last) | _around(listed[0], first, hits)
    factor = np.where(quoted, QUOTED, np.where(_around(listed[1], first, last), ADDRESSED, 1.0))
    # Without any hit, bincount returns integers.
    return np.bincount(text, weight[codes[hits]] * factor, len(offsets) - 1).astype(np.float64)


def _scored(model: dict):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(model["weights"], model["ordinary"], model["stems"])
        for batch in slices(batches, "text"):
            found = np.log1p(abuse(lexicon, batch.column("text")))
            score = 1 / (1 + np.exp(-(model["base"] + model["slope"] * found)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)],
                                             names=[*batch.schema.names, "toxicity"])
    return run


def score_toxicity(documents: DataFrame, model: dict) -> DataFrame:
    """Add toxicity (0 to 1) to ``documents``, scoring every whole ``text``.

    A null or empty text scores as one without hits. Other columns pass through; an existing toxicity
    column is replaced.
    """
    documents = documents.drop("toxicity")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema), "toxicity double"])
    return documents.mapInArrow(_scored(model), schema)


def beginnings(terms: pa.StringArray, letters: int) -> pa.StringArray:
    """The first ``letters`` letters of each term and a ``*``; empty for shorter terms."""
    heads = pc.binary_join_element_wise(pc.utf8_slice_codeunits(terms, 0, letters), "*", "")
    return pc.if_else(pc.greater_equal(pc.utf8_length(terms), letters), heads, "")


def _document_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of the batch that hold each term or word beginning, toxic and not."""
    for batch in slices(batches, "text"):
        words, codes, offsets = distinct_words(batch.column("text"))
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        whole = terms_of(words)
        for terms in (whole, *(beginnings(whole, n) for n in STEM_LETTERS)):
            terms = terms.dictionary_encode()
            counts = np.zeros((2, len(terms.dictionary)), np.int64)
            of_word = terms.indices.to_numpy()
            for label, a, b in zip(toxic, offsets[:-1], offsets[1:], strict=True):
                counts[int(label), np.unique(of_word[codes[a:b]])] += 1
            yield pa.RecordBatch.from_arrays([terms.dictionary, pa.array(counts[1]), pa.array(counts[0])],
                                             names=["term", "toxic", "clean"])


def split_stems(found: pd.DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    """(term weights, stem weights) of marking terms and beginnings (term, toxic, weight).

    A beginning counts as a stem if many words share it. Its words stay terms, so that their misspellings
    are found.
    """
    is_stem = found["term"].str.endswith("*").astype(bool)
    words, heads = found[~is_stem], found[is_stem]
    most: dict[str, int] = {}
    for term, toxic in zip(words["term"], words["toxic"], strict=True):
        for n in STEM_LETTERS:
            most[term[:n]] = max(toxic, most.get(term[:n], 0))
    stems = {t[:-1]: w for t, toxic, w in heads.itertuples(index=False)
             if toxic >= STEM_SPREAD * most.get(t[:-1], 0)}
    return {t: w for t, _, w in words.itertuples(index=False)}, stems


def _marks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a few minima of each text's shingles, which near copies mostly share."""
    a, b = universal_hashes(COPY_MARKS)
    for batch in slices(batches, "text"):
        least = np.array([minima(s, a, b) for s in shingle_sets(batch.column("text"), 5)], np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("text"), batch.column("toxic"), *map(pa.array, least.T)],
                                         names=["text", "toxic", *(f"mark_{i}" for i in range(COPY_MARKS))])


def without_copies(sample: DataFrame) -> DataFrame:
    """Leave about one text of each group of near copies, so that its words count as one text's."""
    marks = [f"mark_{i}" for i in range(COPY_MARKS)]
    marked = sample.select("text", "toxic").mapInArrow(
        _marks, ", ".join(["text string", "toxic int", *(f"{m} long" for m in marks)]))
    for mark in marks:
        marked = marked.dropDuplicates(["toxic", mark])
    return marked.select("text", "toxic")


def _resembling(weights: dict[str, float], stems: dict[str, float]):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(weights, stems=stems)
        for batch in batches:
            yield batch[[t not in weights and lexicon.resembled(t) > 0 for t in batch["term"]]]
    return run


def _found(model: dict):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(model["weights"], model["ordinary"], model["stems"])
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(abuse(lexicon, batch.column("text")))],
                                             names=["toxic", "found"])
    return run


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 30) -> tuple[float, float]:
    """(base, slope) of P(y = 1) = 1 / (1 + exp(-(base + slope * x))) by Newton steps."""
    design, w = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        curve = design.T @ (design * (p * (1 - p))[:, None]) + ridge * np.eye(2)
        w = w - np.clip(np.linalg.solve(curve, design.T @ (p - y) + ridge * w), -2, 2)
    return float(w[0]), float(w[1])


def learn_toxicity(documents: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> dict:
    """Learn lexicon and score from (doc_id, text) and (doc_id, toxic), about ``fit_documents`` of each class at most.

    The sample is drawn on document ids, so that only its own texts are moved. Rows with a null text or label
    are ignored. Without rows of both classes there is no lexicon and every text gets the share of toxic rows,
    or 0 without any rows.
    """
    texts = documents.select("doc_id", "text").where("text IS NOT NULL")
    rows = stored(labels.selectExpr("doc_id", "cast(toxic as int) toxic").where("toxic IN (0, 1)")
                  .join(texts.select("doc_id"), "doc_id"), "toxicity_labels")
    sizes = {r[0]: r[1] for r in rows.groupBy("toxic").count().collect()}
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    model = {"weights": {}, "ordinary": frozenset(), "stems": {}, "slope": 0.0,
             "base": float(np.log((share + 1e-6) / (1 - share + 1e-6)))}
    if len(sizes) < 2:
        return model
    # At most about twice fit_documents ids, whatever the size of the tables.
    chosen = F.broadcast(sample_by(rows, "toxic", fit_documents).distinct())
    sample = stored(without_copies(texts.join(chosen, "doc_id")), "toxicity_sample")
    taken = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    n1, n0 = taken.get(1, 0), taken.get(0, 0)
    terms = stored(sample.mapInArrow(_document_terms, "term string, toxic long, clean long")
                   .where("term <> ''").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
                   "terms")
    lift = (F.col("toxic") + 0.5) / (n1 + 1) / ((F.col("clean") + 0.5) / (n0 + 1))
    both = F.col("toxic") + F.col("clean")
    evidence = sum(F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) * (n1 + n0) / (both * n))).otherwise(0)
                   for c, n in (("toxic", n1), ("clean", n0)))
    marking = (lift >= TERM_LIFT) & (F.col("toxic") >= TERM_SHARE * n1) & (evidence >= TERM_EVIDENCE)
    found = terms.where(marking).select("term", "toxic", F.log(lift).alias("weight")).toPandas()
    model["weights"], model["stems"] = split_stems(found)
    known = terms.where(~marking & (F.col("clean") > 0) & ~F.col("term").endswith("*")).mapInPandas(_resembling(model["weights"], model["stems"]),
                                                                                                       terms.schema)
    model["ordinary"] = frozenset(known.toPandas()["term"])
    scored = sample.mapInArrow(_found(model), "toxic int, found double").toPandas()
    x, y = np.log1p(scored["found"].to_numpy()), scored["toxic"].to_numpy()
    model["base"], model["slope"] = logistic(x, y)
    # The classes were sampled at different rates.
    model["base"] += float(np.log(share / (1 - share) * n0 / max(n1, 1)))
    return model


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    model = learn_toxicity(documents, read_table(spark, data_dir, "labels", ["doc_id", "toxic"]).where(~held_out(4, 2)))
    return (score_toxicity(documents, model)
            .select("doc_id", held_out(4, 2).alias("held_out"), F.col("toxicity").alias("score"),
                    (F.col("toxicity") >= REJECT_FROM).cast("int").alias("predicted")))
