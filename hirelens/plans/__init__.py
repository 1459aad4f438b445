"""End-to-end jobs: each reads the tables under a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds one
``<table>.parquet`` per input table (``raw_job_postings``,
``skill_taxonomy``, ``role_labels``, ``dashboard_views``).
"""
