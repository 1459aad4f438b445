"""Find benchmark questions in documents, also where numbers, names or units were exchanged.

Texts become templates in which each number, name and unit is a typed placeholder. Template windows
of documents and benchmark items are joined on their hash, and the exchanged values must be used
consistently: one value of the question stands for one value of the document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.storage import stored
from hirelens.llm.texts import distinct_words, hash_words, mix, slices
from hirelens.sources.tables import read_table

WINDOW = 5
COVERAGE = 0.8
# Benchmark windows up to this number are sent to the tasks, which then drop other windows before
# the join; beyond it all windows are shuffled.
SHIPPED_WINDOWS = 1_000_000
EDGES = ".,;:!?\"'()[]{}<>|#&*_~=/\\–—…“”„‘’«»"
UNITS = ("% $ € £ ° mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres "
         "kilometers kilometres centimeters centimetres g kg mg lb lbs oz gram grams kilogram kilograms pound pounds "
         "ounce ounces ton tons l ml liter liters litre litres gallon gallons cup cups s sec min h hr hrs second "
         "seconds minute minutes hour hours day days week weeks month months year years mph kph dollar dollars cent "
         "cents euro euros percent degree degrees celsius fahrenheit joules watts volts newtons").split()
NUMBER, NAME, UNIT = np.uint64(1), np.uint64(2), np.uint64(3)


def template_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.StringArray, np.ndarray]:
    """(template value of every word, offsets of each text, distinct terms, term of every word).

    A capitalised word is a name unless it begins a text or follows the end of a sentence.
    """
    words, codes, offsets = distinct_words(texts, lower=False)
    terms = pc.utf8_trim(words, EDGES)
    plain = pc.utf8_lower(terms)
    flag = lambda x: x.to_numpy(zero_copy_only=False).astype(bool)
    value = mix(hash_words(plain) | np.uint64(4)) if len(words) else np.zeros(0, np.uint64)
    value[flag(pc.is_in(plain, pa.array(UNITS)))] = UNIT
    value[flag(pc.match_substring_regex(terms, r"^[-+$€£]?\d[\d.,:/]*(?:st|nd|rd|th|%)?$"))] = NUMBER
    capital = flag(pc.match_substring_regex(terms, r"^\p{Lu}\p{Ll}"))[codes]
    closes = flag(pc.match_substring_regex(words, r"[.!?:]\W*$"))[codes]
    begins = np.ones(len(codes), bool)
    begins[1:] = closes[:-1]
    begins[offsets[:-1][offsets[:-1] < len(codes)]] = True
    return np.where(capital & ~begins, NAME, value[codes]), offsets, plain, codes


def _windows(key: str, size: int, wanted: np.ndarray | None):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, offsets, terms, codes = template_words(batch.column("text"))
            count = max(0, len(values) - size + 1)
            rolled, literal = np.zeros(count, np.uint64), np.zeros(count, np.int64)
            with np.errstate(over="ignore"):
                for i in range(size):
                    rolled = mix(rolled + values[i:i + count])
                    literal += values[i:i + count] > UNIT
            text = np.searchsorted(offsets, np.arange(count), side="right") - 1
            good = (literal > 0) & (np.arange(count) + size <= offsets[text + 1])
            if wanted is not None:
                at = np.minimum(np.searchsorted(wanted, rolled), max(0, len(wanted) - 1))
                good &= wanted[at] == rolled if len(wanted) else False
            places = np.flatnonzero(good)
            inside = places[:, None] + np.arange(size)
            filled = values[inside] <= UNIT
            slots = pa.array(np.where(filled, codes[inside], -1).ravel())
            slots = terms.take(pc.if_else(pc.less(slots, 0), None, slots))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(pa.array(text[places])), pa.array(rolled[places].view(np.int64)),
                 pa.array(places - offsets[text[places]]),
                 pa.ListArray.from_arrays(np.arange(0, len(slots) + 1, size, dtype=np.int32), slots)],
                names=[key, "template", "place", "slots"])
    return run


def template_windows(texts: DataFrame, key: str, size: int = WINDOW, wanted: np.ndarray | None = None) -> DataFrame:
    """(key, template, place, slots) of each window with a literal word; ``wanted`` limits the templates."""
    return texts.select(F.col(key).cast("long"), "text").mapInArrow(
        _windows(key, size, wanted), f"{key} long, template long, place long, slots array<string>")


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE,
                    size: int = WINDOW) -> DataFrame:
    """Pairs of documents (doc_id, text) and benchmark items (item_id, text) they contain.

    A document contains an item if it holds at least ``coverage`` of the item's template windows with
    consistent values. Returns doc_id, item_id, coverage and exchanged (some value differs). Null texts,
    and items shorter than a window or made of placeholders alone, match nothing. Repeated rows count
    once.
    """
    items = stored(template_windows(benchmark.distinct(), "item_id", size), "benchmark_windows")
    templates = items.select("template").distinct()
    wanted = None
    if templates.count() <= SHIPPED_WINDOWS:
        wanted = np.sort(templates.toPandas()["template"].to_numpy(np.int64).view(np.uint64))
    sizes = items.groupBy("item_id").agg(F.countDistinct("place").alias("windows"))
    hits = stored(template_windows(documents, "doc_id", size, wanted).alias("d")
                  .join(items.alias("b"), F.col("d.template") == F.col("b.template"))
                  .select("doc_id", "item_id", F.col("b.place").alias("place"),
                          (F.col("d.place") - F.col("b.place")).alias("shift"),
                          F.arrays_zip(F.col("b.slots").alias("asked"), F.col("d.slots").alias("given")).alias("slots")),
                  "template_hits")
    values = (hits.select("doc_id", "item_id", "shift", F.explode("slots").alias("slot"))
              .where("slot.asked IS NOT NULL").groupBy("doc_id", "item_id", "shift", "slot.asked")
              .agg(F.min("slot.given").alias("low"), F.max("slot.given").alias("high"))
              .groupBy("doc_id", "item_id", "shift")
              .agg(F.max(F.col("low") != F.col("high")).alias("mixed"),
                   F.max((F.col("low") != F.col("asked")) | (F.col("high") != F.col("asked"))).alias("exchanged")))
    return (hits.join(values, ["doc_id", "item_id", "shift"], "left").where("mixed IS NULL OR NOT mixed")
            .groupBy("doc_id", "item_id")
            .agg(F.countDistinct("place").alias("found"), F.coalesce(F.max("exchanged"), F.lit(False)).alias("exchanged"))
            .join(sizes, "item_id").withColumn("coverage", F.col("found") / F.col("windows"))
            .where(F.col("coverage") >= coverage).select("doc_id", "item_id", "coverage", "exchanged"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
