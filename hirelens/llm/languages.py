"""Language identification by interpolated Kneser-Ney character models.

All languages share one sorted array of hashed n-grams per order, with a probability for each
language beside it. A text goes to the language with the lowest cross-entropy per character; one
that fits no language as well as known texts do is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.samples import held_out, sample_by
from hirelens.llm.storage import stored
from hirelens.llm.texts import distinct_words, slices
from hirelens.sources.tables import read_table

ORDER = 4
# Documents per language that the models are fitted on, and more to calibrate scores with.
FIT_DOCUMENTS, CALIBRATION_DOCUMENTS = 1500, 300
# A text is rejected if it exceeds this share of its language's known texts by more nats per character. Means
# over few characters vary more, so texts are compared after taking off SPREAD by the root of their length.
KNOWN_SHARE, SLACK, SPREAD = 0.95, 0.7, 4.0
UNDETERMINED = "und"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def letters(words: pa.StringArray) -> pa.StringArray:
    """Lower-case words with everything but letters turned into single spaces at most."""
    return pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(words), r"\P{L}+", " "), " ")


def character_grams(words: pa.StringArray, order: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """(keys of the 0 to ``order`` characters ending at each place, predicted places, their words).

    Words are padded with spaces, so that every predicted character has a full context.
    """
    text = "".join([" " * (order - 1) + w + " " for w in words.to_pylist()])
    symbols = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + order
    word = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.arange(len(symbols)) - (np.cumsum(sizes) - sizes)[word]
    keys, power = [np.zeros(len(symbols), np.uint64)], np.uint64(1)
    with np.errstate(over="ignore"):
        for k in range(order):
            key = keys[-1].copy()
            key[k:] += symbols[:len(symbols) - k] * power
            keys.append(key)
            power *= _BASE
    places = np.flatnonzero(inside >= order - 1)
    return keys, places, word[places]


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of each key in the sorted table, whether it is there)."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def fit_models(samples: list[tuple[pa.StringArray, np.ndarray]], order: int = ORDER) -> dict:
    """Interpolated Kneser-Ney models of (distinct words, their counts), one pair per language."""
    counts = [[None] * len(samples) for _ in range(order + 1)]
    for j, (words, weights) in enumerate(samples):
        keys, places, word = character_grams(words, order)
        own = weights[word].astype(np.float64)
        for k in range(order, 0, -1):
            gram, first, code = np.unique(keys[k][places], return_index=True, return_inverse=True)
            total = np.bincount(code, own, len(gram))
            places = places[first]
            counts[k][j] = gram, keys[k - 1][places], keys[k - 1][places - 1], total
            own = np.ones(len(places))  # lower orders count the different characters before them
    symbols = len(np.unique(np.concatenate([c[0] for c in counts[1]])))
    orders, below, lower = [], np.zeros(1, np.uint64), np.full((1, len(samples)), 1 / (symbols + 1))
    for k in range(1, order + 1):
        grams, first = np.unique(np.concatenate([c[0] for c in counts[k]]), return_index=True)
        suffix = np.concatenate([c[1] for c in counts[k]])[first]
        context = np.concatenate([c[2] for c in counts[k]])[first]
        contexts = np.unique(context)
        seen, weight = np.zeros((len(grams), len(samples))), np.ones((len(contexts), len(samples)))
        for j, (gram, _, before, total) in enumerate(counts[k]):
            once, twice = (total == 1).sum(), (total == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            at = np.searchsorted(contexts, before)
            mass = np.bincount(at, total, len(contexts))
            kinds = np.bincount(at, minlength=len(contexts))
            weight[:, j] = np.where(mass > 0, discount * kinds / np.maximum(mass, 1), 1)
            seen[np.searchsorted(grams, gram), j] = (total - discount) / mass[at]
        probability = seen + weight[np.searchsorted(contexts, context)] * lower[np.searchsorted(below, suffix)]
        orders.append((grams, probability, contexts, weight))
        below, lower = grams, probability
    return {"orders": orders, "floor": 1 / (symbols + 1), "languages": len(samples)}


def _probabilities(models: dict, keys: list[np.ndarray], places: np.ndarray, k: int) -> np.ndarray:
    """Probability of the character at each place by language, from contexts of k - 1 characters."""
    if k == 0:
        return np.full((len(places), models["languages"]), models["floor"])
    grams, probability, contexts, weight = models["orders"][k - 1]
    at, known = _find(grams, keys[k][places])
    out = probability[at]
    if not known.all():
        rest = places[~known]
        lower = _probabilities(models, keys, rest, k - 1)
        at, met = _find(contexts, keys[k - 1][rest - 1])
        out[~known] = np.where(met[:, None], weight[at] * lower, lower)
    return out


def cross_entropies(models: dict, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(nats per character of each text in each language, number of characters; 0 without letters)."""
    words, codes, offsets = distinct_words(texts)
    plain = letters(words).dictionary_encode()
    keys, places, word = character_grams(plain.dictionary, len(models["orders"]))
    nats = -np.log(_probabilities(models, keys, places, len(models["orders"])))
    size = pc.utf8_length(plain.dictionary).to_numpy(zero_copy_only=False)
    table = np.column_stack([np.bincount(word, n, len(size)) for n in nats.T] + [np.where(size > 0, size + 1, 0)])
    table[size == 0] = 0
    table = table[plain.indices.to_numpy()]
    sums = np.zeros((len(offsets) - 1, table.shape[1]))
    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        sums[i] = table[codes[a:b]].sum(axis=0)
    return sums[:, :-1] / np.maximum(sums[:, -1:], 1), sums[:, -1].astype(np.int64)


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        for lang in pc.unique(batch.column("lang")).to_pylist():
            words, codes, _ = distinct_words(batch.filter(pc.equal(batch.column("lang"), lang)).column("text"))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(words), pa.string()), letters(words),
                 pa.array(np.bincount(codes, minlength=len(words)))], names=["lang", "word", "n"])


def _scored(model: dict):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model["names"], UNDETERMINED], dtype=object)
        for batch in slices(batches, "text"):
            best = np.full(batch.num_rows, len(names) - 1)
            score, fits = np.zeros(batch.num_rows), np.zeros(batch.num_rows, bool)
            if model["names"]:
                nats, size = cross_entropies(model["models"], batch.column("text"))
                best = np.where(size > 0, nats.argmin(axis=1), len(names) - 1)
                low = nats.min(axis=1)
                odds = np.exp(-model["sharpness"] * (nats - low[:, None]) * np.sqrt(size)[:, None])
                score = np.where(size > 0, 1 / odds.sum(axis=1), 0)
                fits = (size > 0) & (low - SPREAD / np.sqrt(np.maximum(size, 1)) <= np.append(model["usual"], 0)[best] + SLACK)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[best], pa.string()), pa.array(score), pa.array(fits)],
                names=[*batch.schema.names, "lang_pred", "lang_score", "lang_fits"])
    return run


def identify(documents: DataFrame, model: dict) -> DataFrame:
    """Add lang_pred, lang_score (0 to 1) and lang_fits to ``documents``, scoring every whole ``text``.

    lang_pred is ``und`` with score 0 for a text that is null or has no letter, and for all texts if no
    language was learned. lang_fits is false for these and for texts unlike any learned language.
    Other columns pass through; those of the three names are replaced.
    """
    own = ["lang_pred", "lang_score", "lang_fits"]
    documents = documents.drop(*own)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema),
                        "lang_pred string, lang_score double, lang_fits boolean"])
    return documents.mapInArrow(_scored(model), schema)


def learn_languages(labelled: DataFrame, fit_documents: int = FIT_DOCUMENTS,
                    calibration_documents: int = CALIBRATION_DOCUMENTS) -> dict:
    """Fit the models on (doc_id, text, lang), at most about the given numbers of documents a language.

    Rows with a null language or text are ignored. A tenth of the sample or so is set aside to choose
    how sharply scores follow cross-entropies and how badly a text may fit.
    """
    rows = labelled.select("doc_id", "text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    sample = stored(sample_by(rows, "lang", fit_documents + calibration_documents), "language_sample")
    aside = F.pmod(F.xxhash64("doc_id", F.lit("aside")), F.lit(fit_documents + calibration_documents)) \
        < calibration_documents
    words = (sample.where(~aside).mapInArrow(_word_counts, "lang string, word string, n long")
             .where("word <> ''").groupBy("lang", "word").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(words["lang"].unique())
    model = {"names": names, "sharpness": 1.0, "usual": np.full(len(names), np.inf)}
    if not names:
        return model
    by = {lang: part.sort_values("word") for lang, part in words.groupby("lang")}
    model["models"] = fit_models([(pa.array(by[x]["word"], pa.string()), by[x]["n"].to_numpy()) for x in names])
    known = (sample.where(aside).mapInArrow(_entropies(model["models"]), "lang string, size long, nats array<double>")
             .where("size > 0").toPandas())
    known = known[known["lang"].isin(names)]
    if len(known):
        _calibrate(model, known)
    return model


def _entropies(models: dict):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            nats, size = cross_entropies(models, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(size), pa.array(nats.tolist())],
                                             names=["lang", "size", "nats"])
    return run


def _calibrate(model: dict, known: pd.DataFrame) -> None:
    """Set the sharpness of least log loss and what most of each language's own texts stay below."""
    nats, truth = np.array(known["nats"].tolist()), known["lang"].map(model["names"].index).to_numpy()
    gaps = (nats - nats.min(axis=1, keepdims=True)) * np.sqrt(known["size"].to_numpy())[:, None]

    def loss(sharpness: float) -> float:
        own = np.log(np.exp(-sharpness * gaps).sum(axis=1)) + sharpness * gaps[np.arange(len(truth)), truth]
        return float(own.mean())

    model["sharpness"] = min((2.0 ** k for k in range(-6, 7)), key=loss)
    own = nats[np.arange(len(truth)), truth] - SPREAD / np.sqrt(known["size"].to_numpy())
    model["usual"] = np.array([np.quantile(own[truth == j] if (truth == j).any() else own, KNOWN_SHARE)
                               for j in range(len(model["names"]))])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    model = learn_languages(documents.where(~held_out(3, 1)))
    return (identify(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
                    "lang_fits"))
