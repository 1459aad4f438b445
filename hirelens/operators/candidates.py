"""Skills that the taxonomy lacks, found where postings list them among known ones.

A description is cut into lists, and lists into items. An unknown item between known skills is most likely a
skill too, as "qlik" in "Tools (Excel, Qlik, SQL)".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.operators.skills import INLINE_PHRASE_LIMIT

# Lists end at colons, round brackets and full stops, but not at the stop inside "node.js" or "2.5".
LIST_END = r"[:()]|\.(?![a-zA-Z0-9])"
ITEM_END = r"[,;/•]"


def listed_items(text: Column) -> Column:
    """Array of lists, each an array of the items of a lower-cased text, without a leading 'and' or 'or'."""
    item = lambda i: F.regexp_replace(F.trim(i), "^(and|or) ", "")
    return F.transform(F.split(text, LIST_END), lambda part: F.transform(F.split(part, ITEM_END), item))


def known_items(phrases: DataFrame) -> DataFrame:
    """Distinct ``item``: every taxonomy skill, and the pieces that the same cuts make of one ('ci' of 'ci/cd')."""
    pieces = F.concat(F.array("skill"), F.flatten(listed_items(F.col("skill"))))
    return phrases.select(F.explode(pieces).alias("item")).where("item <> ''").distinct()


def _with_known(lists: DataFrame, known: DataFrame, limit: int) -> DataFrame:
    """Add ``present``, the known items of each posting, null or empty if it has none."""
    items = F.array_distinct(F.flatten("lists"))
    few = [r.item for r in known.limit(limit + 1).collect()]
    if len(few) <= limit:
        return lists.withColumn("present", F.array_intersect(items, F.array(*map(F.lit, few)).cast("array<string>")))
    found = (lists.select("job_id", F.explode(items).alias("item")).join(known, "item")
             .groupBy("job_id").agg(F.collect_set("item").alias("present")))
    return lists.join(found, "job_id")


def taxonomy_candidates(staged: DataFrame, phrases: DataFrame, limit: int = INLINE_PHRASE_LIMIT) -> DataFrame:
    """(term, postings, companies) of each unknown item with known ones before and after it in its list.

    ``staged`` has one row per job_id with company and description_full. Up to ``limit`` known items are compared
    inside the scan; a larger taxonomy is joined to the items of the postings.
    """
    lists = staged.select("job_id", "company", listed_items(F.lower("description_full")).alias("lists"))
    known = F.col("present")

    def between(items: Column) -> Column:
        hits = F.transform(items, lambda i: F.array_contains(known, i))
        first, after = F.array_position(hits, True), F.array_position(F.reverse(hits), True)
        inner = F.slice(items, first.cast("int"), (F.size(items) - first - after + 2).cast("int"))
        return F.filter(inner, lambda i: (i != "") & ~F.array_contains(known, i))

    useful = F.filter("lists", lambda items: F.arrays_overlap(items, known))
    terms = F.array_distinct(F.flatten(F.transform(useful, between)))
    # A posting gives each term once. Counting by company first spreads a term that every posting lists.
    return (_with_known(lists, known_items(phrases), limit).where(F.size("present") > 0)
            .select("company", F.explode(terms).alias("term"))
            .groupBy("term", "company").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("term").agg(F.sum("n").alias("postings"), F.count(F.lit(1)).alias("companies")))
