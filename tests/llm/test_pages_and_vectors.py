"""Archives and embeddings: exact round trips and brute-force comparisons over made-up rows."""

import gzip
import hashlib

import numpy as np

from hirelens.llm import vectors
from hirelens.llm.vectors import near_duplicate_vectors
from hirelens.llm.warc import archive_pages, read_warc
from hirelens.session import run_dir


def test_archived_pages_come_back_whole(spark):
    long = "<p>é same page</p>" * 20
    pages = {1: "short", 2: "short", 3: long, 4: long, 5: None, 6: "", 7: "x\r\n\r\ny" * 50_000, -8: long}
    rows = [(i, None if i == 4 else f"http://example.org/{i}", html, "x") for i, html in pages.items()]
    path = run_dir(spark, "test-warc")
    archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string, digest string"), path)
    got = {r.record_id: r for r in read_warc(spark, path).collect()}
    assert len(got) == len(pages)
    for i, html in pages.items():
        record, payload = got[f"<urn:page:{i}>"], (html or "").encode()
        revisit = html == long and i != -8
        assert record.record_type == ("revisit" if revisit else "response")
        assert record.refers_to == ("<urn:page:-8>" if revisit else None)
        assert bytes(record.payload) == (b"" if revisit else payload)
        assert record.payload_digest == "sha256:" + hashlib.sha256(payload).hexdigest()
        assert record.payload_bytes == len(payload)
    kept = read_warc(spark, path, payloads=False).where("record_type = 'revisit'").collect()
    assert len(kept) == 2 and all(r.payload is None for r in kept)


def test_empty_tables_and_ordinary_archives_are_read(spark, tmp_path):
    path = run_dir(spark, "test-empty-warc")
    archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_warc(spark, path).count() == 0
    # Made-up records as crawlers write them.
    records = [f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{i}>\r\nContent-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"
               for i, (kind, body) in enumerate([("warcinfo", b""), ("response", b"a\r\n\r\nWARC/1.0\r\n" * 999), ("response", b"\xff")])]
    (tmp_path / "0.warc.gz").write_bytes(b"")
    (tmp_path / "1.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "2.warc").write_bytes(b"".join(records))
    rows = read_warc(spark, str(tmp_path)).where("record_type = 'response'").collect()
    assert sorted((r.record_id, r.payload_bytes, bytes(r.payload)) for r in rows) == sorted(
        2 * [("<1>", 999 * 15, b"a\r\n\r\nWARC/1.0\r\n" * 999), ("<2>", 1, b"\xff")])


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(40, 16))
    made = [m + rng.normal(scale=s, size=16) for m in middles for s in (0.0, 0.1, 0.2, 0.3, 0.3)]
    rows = [(i, v.tolist(), 0) for i, v in enumerate([*made, made[0], made[0], 3 * made[1]])]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] + [1.0] * 15, 0), (903, [None] + [1.0] * 15, 0),
           (904, [float("inf")] * 16, 0), (905, [1.0], 0)]
    got = {r.vec_id: r for r in near_duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster int")).collect()}
    unit = np.array([v for _, v, _ in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    least = np.arange(len(rows))
    for _ in rows:
        least = np.where(near, least, len(rows)).min(axis=1)
    assert [got[i].n_links for i in range(len(rows))] == (near.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(len(rows))] == least.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i, _, _ in odd)


def test_links_that_the_graph_search_misses_are_found(spark, monkeypatch):
    search = vectors._search
    monkeypatch.setattr(vectors, "_search", lambda *args: search(*args).selectExpr(
        "vec_id", "0L n_near", "cast(array() as array<long>) joined"))
    monkeypatch.setattr(vectors, "PAIRED", 50, raising=False)
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(100, 16))
    middles[50:] = middles[50]
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([middles, middles + rng.normal(scale=0.05, size=middles.shape)]))]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert all(got[i].n_links == (1 if i % 100 < 50 else 99) and got[i].component_id == min(i % 100, 50) for i in range(200))
