"""Job-posting analytics on Spark.

Raw scraped postings are cleaned, keyed and deduplicated into a staged table,
tagged with skills from a taxonomy, and reported on as skill demand by role,
location and day.  A TF-IDF and logistic-regression model predicts each
posting's role family from its text.

Every step is a function from DataFrames to a DataFrame, so Spark plans the
whole chain; the ``plans`` package holds the end-to-end jobs that read and
write tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
