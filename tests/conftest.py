import math
import os
import tempfile

import duckdb
import pytest

from hirelens.session import build_session

TABLES = ("raw_job_postings", "skill_taxonomy", "role_labels", "dashboard_views")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="hirelens-tests", shuffle_partitions=8,
                            extra_conf={"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hirelens-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return str(v)


def rows_of(pdf, cols):
    """Sorted list of tuples, for order-free comparison."""
    out = [tuple(_norm_value(v) for v in r) for r in pdf[cols].itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is not None, x) for x in r))


def assert_same_rows(spark_df, con, sql):
    got = spark_df.toPandas()
    want = con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns) or set(cols) <= set(want.columns)
    assert rows_of(got, cols) == rows_of(want, cols)


def plain_quotas(class_sizes, test_size):
    """Test rows per class by largest remainder, in plain Python."""
    n = sum(class_sizes.values())
    n_test = math.ceil(test_size * n)
    shares = {label: divmod(n_test * size, n) for label, size in class_sizes.items()}
    last = sorted(shares, key=lambda label: (-shares[label][1], label))[:n_test - sum(s[0] for s in shares.values())]
    return {label: share[0] + (label in last) for label, share in shares.items()}
