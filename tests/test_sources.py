"""Landing the scraped extract from CSV, and replacing stored tables."""

import csv

import pytest

from hirelens.operators.staging import land_raw_postings, stage_postings
from hirelens.schemas import SCRAPED_COLUMNS
from hirelens.plans.warehouse import land_csv_extract
from hirelens.sources import tables
from hirelens.sources.tables import read_table, replace_table, superseded_versions


def _write_extract(path):
    # Made-up postings with the awkward shapes a scraped CSV has.
    rows = [
        ["0", "Data Engineer", "Acme, Inc.", "Remote", "4.1", "Today", "$100,000 a year",
         'Build "fast" pipelines', "https://x/0", "Line one\nline two, with comma"],
        ["1", "NA", "Beta", "Denver, CO", "", "3 days ago", "NA", "ends with \\", "https://x/1",
         "Python and SQL"],
    ]
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_MINIMAL)
        w.writerow([""] + list(SCRAPED_COLUMNS))
        w.writerows(rows)


def test_replace_table_is_whole_and_rerunnable(spark, tmp_path):
    root = str(tmp_path)
    replace_table(spark.range(10), root, "t")
    replace_table(spark.range(3), root, "t")
    assert read_table(spark, root, "t").count() == 3


def test_replacing_a_table_may_read_it_and_a_failed_write_keeps_it(spark, tmp_path):
    root = str(tmp_path)
    replace_table(spark.range(5), root, "t")
    replace_table(read_table(spark, root, "t").where("id > 1"), root, "t")
    broken = read_table(spark, root, "t").selectExpr("assert_true(id < 3) as x", "id")
    with pytest.raises(Exception, match="id < 3"):
        replace_table(broken, root, "t")
    assert sorted(r.id for r in read_table(spark, root, "t").collect()) == [2, 3, 4]


def test_a_stop_before_the_commit_leaves_the_old_version(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    spark.range(4).write.parquet(tables.table_path(root, "t"))

    def stop(*_):
        raise KeyboardInterrupt

    for now in (4, 5):  # a plain table first, then a version
        with monkeypatch.context() as stopped:
            stopped.setattr(tables, "commit_version", stop)
            with pytest.raises(KeyboardInterrupt):
                replace_table(spark.range(9), root, "t")
        assert read_table(spark, root, "t").count() == now
        replace_table(spark.range(5), root, "t")
        assert read_table(spark, root, "t").count() == 5
    old = superseded_versions(spark, root, "t")
    assert len(old) == 3 and not set(old) & {f.rsplit("/", 1)[0] for f in read_table(spark, root, "t").inputFiles()}


def test_files_with_other_column_orders_land_together_or_not_at_all(spark, tmp_path):
    first, other, bad = (tmp_path / f"{n}.csv" for n in ("first", "other", "bad"))
    _write_extract(first)
    with open(other, "w", newline="") as fh:  # made-up record
        w = csv.writer(fh, lineterminator="\n")
        w.writerow([*reversed(SCRAPED_COLUMNS), ""])
        w.writerow(["full\r\ntext", "https://x/7", "short", "", "Today", "3.5", "Remote", "Acme", "Analyst", "7"])
    bad.write_text("Title,Company\nx,y\n")
    root = str(tmp_path / "raw")
    for paths in ([first, other], [first, bad], [first, tmp_path / "absent.csv"]):
        if paths[1] == other:
            land_csv_extract(spark, [str(p) for p in paths], root)
        else:
            with pytest.raises((ValueError, FileNotFoundError)):
                land_csv_extract(spark, [str(p) for p in paths], root)
        rows = {r.record_id: r for r in read_table(spark, root, "raw_job_postings").collect()}
        assert set(rows) == {0, 1, 7}
        assert (rows[7].Title, rows[7].Rating, rows[7].Salary, rows[7].Descriptions) == ("Analyst", 3.5, None, "full\r\ntext")
    assert tuple(read_table(spark, root, "raw_job_postings_report").first()) == ("raw_job_postings", 3, 10)
