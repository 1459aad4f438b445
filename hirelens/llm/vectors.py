"""Near-duplicate embeddings through a flat neighbour graph.

Vectors are dealt to their nearest clusters, several each. Every cluster builds a graph of robustly
pruned neighbours, and the lists of a vector from all its clusters are united. Each vector then
searches the graph of its nearest cluster from the cluster's medoid, and widens the search for as long
as it meets vectors in range; one that meets very many is compared with the whole cluster. Large clusters
are split, and every part searched by every other. Only exactly verified links count. Where the graph leads
past too many links, blocks of vectors are compared in pairs instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.components import connected_components
from hirelens.llm.storage import stored
from hirelens.llm.texts import mix
from hirelens.sources.tables import read_table

COSINE = 0.95
# Vectors per cluster aimed at, and the most clusters and sampled vectors that centres are fitted on.
CLUSTER_VECTORS, MOST_CLUSTERS, SAMPLE = 1000, 4096, 20_000
OVERLAP = 3
# Neighbours considered and kept per vector, and how much shorter a detour must be to prune one.
CANDIDATES, DEGREE, ALPHA = 48, 24, 1.2
# Nearest vectors whose neighbours a search always looks at.
BEAM = 24
# Steps after which a search that still meets vectors in range gives way to a comparison with all.
STEPS = 64
BLOCK = 512
# Most vectors of a cluster that one graph holds; larger clusters get several.
SHARD = 4096
# The audit: vectors compared with all others, and the share of their links that must be found.
AUDITED, RECALL = 200, 0.98
# Vectors per block aimed at when blocks are compared in pairs.
PAIRED = 4096


def unit_rows(vectors: Iterable[np.ndarray]) -> np.ndarray:
    """The vectors as rows of length one, in double precision."""
    rows = np.stack(list(vectors)).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def centres(sample: np.ndarray, count: int, rounds: int = 8, seed: int = 7) -> np.ndarray:
    """Spherical k-means centres of the sampled rows."""
    middle = sample[np.random.default_rng(seed).choice(len(sample), count, replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([(part @ middle.T).argmax(axis=1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
        sums = np.zeros_like(middle)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        middle = np.where(length > 0, sums / np.maximum(length, 1e-12), middle)
    return middle


def robust_prune(near: np.ndarray, rows: np.ndarray, own: np.ndarray) -> list[int]:
    """Keep neighbours, nearest first, that no kept one is much closer to than the vector itself."""
    gap, left, kept = 1 - rows[near] @ own, np.ones(len(near), bool), []
    between = 1 - rows[near] @ rows[near].T
    for i in range(len(near)):
        if left[i]:
            kept.append(int(near[i]))
            if len(kept) == DEGREE:
                break
            left &= ALPHA * between[i] > gap
    return kept


def _dealt(middle: np.ndarray, overlap: int):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                order = np.argsort(-(unit_rows(batch["embedding"]) @ middle.T), axis=1)[:, :overlap]
                yield batch.assign(clusters=list(order.astype(np.int32)))
    return run


def _neighbours(cluster: pd.DataFrame) -> pd.DataFrame:
    """Pruned neighbour lists of one cluster, each joined to the medoid both ways."""
    cluster = cluster.sort_values("vec_id")
    ids, rows = cluster["vec_id"].to_numpy(), unit_rows(cluster["embedding"])
    medoid = int((rows @ rows.mean(axis=0)).argmax())
    most, lists = min(CANDIDATES + 1, len(ids)), []
    for start in range(0, len(ids), BLOCK):
        close = rows[start:start + BLOCK] @ rows.T
        near = np.argpartition(-close, most - 1, axis=1)[:, :most]
        near = np.take_along_axis(near, np.argsort(-np.take_along_axis(close, near, 1), axis=1, kind="stable"), 1)
        lists += [robust_prune(n[n != start + i], rows, rows[start + i]) for i, n in enumerate(near)]
    pairs = [(i, j) for i, kept in enumerate(lists) for j in kept]
    pairs += [(j, i) for i, j in pairs] + [(medoid, i) for i in range(0, len(ids), max(1, len(ids) // DEGREE)) if i != medoid]
    a, b = np.array(pairs or np.zeros((0, 2)), np.int64).T
    return pd.DataFrame({"vec_id": ids[a], "neighbour": ids[b]})


def range_search(queries: np.ndarray, rows: np.ndarray, offsets: np.ndarray, edges: np.ndarray, start: int,
                 least: float) -> np.ndarray:
    """Cosine of each query to each row it met, -2 elsewhere.

    A search expands the nearest row not expanded yet, BEAM times and on while that row is in range. After
    STEPS it meets all rows.
    """
    met = np.full((len(queries), len(rows)), -2.0)
    met[:, start] = queries @ rows[start]
    open_ = met.copy()
    active, steps = np.arange(len(queries)), 0
    while len(active):
        if steps == STEPS:
            met[active] = queries[active] @ rows.T
            break
        best = open_[active].argmax(axis=1)
        value = open_[active, best]
        going = (value > -2) & ((steps < BEAM) | (value >= least))
        active, best = active[going], best[going]
        open_[active, best] = -2.0
        sizes = offsets[best + 1] - offsets[best]
        query = np.repeat(active, sizes)
        row = edges[np.repeat(offsets[best] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        new = met[query, row] == -2.0
        query, row = query[new], row[new]
        found = np.einsum("ij,ij->i", queries[query], rows[row])
        met[query, row] = open_[query, row] = found
        steps += 1
    return met


def joining(group: np.ndarray, i: int, to: np.ndarray) -> np.ndarray:
    """Those of ``to`` that link ``i`` to groups not joined with its own yet, one each; joins them."""
    others, first = np.unique(group[to], return_index=True)
    fresh = others != group[i]
    group[np.isin(group, others[fresh])] = group[i]
    return to[first[fresh]]


def _edges(ids: np.ndarray, neighbours: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(where each row's list begins, row numbers of all neighbours that are among the sorted ``ids``)."""
    every = np.concatenate([np.zeros(0, np.int64), *neighbours]).astype(np.int64)
    owner = np.repeat(np.arange(len(ids)), [len(n) for n in neighbours])
    at = np.minimum(np.searchsorted(ids, every), len(ids) - 1)
    here = ids[at] == every
    return np.concatenate([[0], np.cumsum(np.bincount(owner[here], minlength=len(ids)))]), at[here]


def _links(least: float):
    """Links from the vectors of one part of a cluster (``asks``) to those of another."""
    def run(region: pd.DataFrame) -> pd.DataFrame:
        region = region.sort_values("vec_id", ignore_index=True)
        asks = region["asks"].to_numpy()
        ours, theirs = region[asks], region[~asks]
        if ours.empty or theirs.empty:
            return pd.DataFrame({"vec_id": [], "n_near": [], "joined": []})
        own, ids = ours["vec_id"].to_numpy(), theirs["vec_id"].to_numpy()
        queries, rows, copies = unit_rows(ours["embedding"]), unit_rows(theirs["embedding"]), theirs["copies"].to_numpy()
        offsets, edges = _edges(ids, theirs["neighbours"].tolist())
        medoid = int((rows @ rows.mean(axis=0)).argmax())
        group, out = np.arange(len(own) + len(ids)), []
        for start in range(0, len(own), BLOCK):
            near = range_search(queries[start:start + BLOCK], rows, offsets, edges, medoid, least) >= least
            near &= own[start:start + BLOCK, None] != ids
            for i, found in enumerate(near, start):
                to = np.flatnonzero(found)
                out.append((own[i], int(copies[to].sum()), ids[joining(group, i, to + len(own)) - len(own)].tolist()))
        return pd.DataFrame(out, columns=["vec_id", "n_near", "joined"])
    return run


def _summed(links: DataFrame, name: str) -> DataFrame:
    """One row per vector from what it found in several places."""
    return stored(links.groupBy("vec_id").agg(F.sum("n_near").alias("n_near"), F.flatten(F.collect_list("joined")).alias("joined")),
                  name)


def _search(vectors: DataFrame, middle: np.ndarray, overlap: int, least: float) -> DataFrame:
    """(vec_id, n_near, joined) of each distinct vector: links to others, and links enough to join them."""
    dealt = stored(vectors.mapInPandas(_dealt(middle, overlap), "vec_id long, copies long, embedding array<double>, "
                                                                "clusters array<int>"), "dealt_vectors")
    members = dealt.select("vec_id", F.posexplode("clusters").alias("place", "cluster"))
    # One row per cluster, of which there are at most MOST_CLUSTERS.
    sizes = F.broadcast(members.groupBy("cluster").agg(F.ceil(F.count("*") / SHARD).alias("parts")))
    members = stored(members.join(sizes, "cluster").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts"))), "shards")
    edges = (members.join(dealt.select("vec_id", "embedding"), "vec_id").groupBy("cluster", "part")
             .applyInPandas(_neighbours, "vec_id long, neighbour long"))
    graph = stored(dealt.drop("clusters").join(edges.groupBy("vec_id").agg(F.collect_set("neighbour").alias("neighbours")), "vec_id", "left")
                   .withColumn("neighbours", F.coalesce("neighbours", F.array().cast("array<long>"))), "vector_graph")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    targets = members.select("vec_id", "cluster", other.alias("ours"), F.col("part").alias("theirs"), F.lit(False).alias("asks"))
    asking = (members.where("place = 0")
              .select("vec_id", "cluster", F.col("part").alias("ours"), other.alias("theirs"), F.lit(True).alias("asks")))
    return _summed(targets.union(asking).join(graph, "vec_id").groupBy("cluster", "ours", "theirs")
                   .applyInPandas(_links(least), "vec_id long, n_near long, joined array<long>"), "vector_links")


def _homes(middle: np.ndarray):
    """Add each vector's nearest cluster and its angle to the centre."""
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                close = unit_rows(batch["embedding"]) @ middle.T
                yield batch.assign(cluster=close.argmax(axis=1), angle=np.arccos(np.clip(close.max(axis=1), -1, 1)))
    return run


def _met(least: float):
    """Links between the vectors of two blocks, or within one."""
    def run(pair: pd.DataFrame) -> pd.DataFrame:
        ids, rows, copies = pair["vec_id"].to_numpy(), unit_rows(pair["embedding"]), pair["copies"].to_numpy()
        ours, theirs = (np.flatnonzero(pair["block"] == pair[side]) for side in ("low", "high"))
        n_near, joined, group = np.zeros(len(ids), np.int64), [[] for _ in ids], np.arange(len(ids))
        for start in range(0, len(ours), BLOCK):
            part = ours[start:start + BLOCK]
            near = (rows[part] @ rows[theirs].T >= least) & (part[:, None] != theirs)
            n_near[part] += near @ copies[theirs]
            if pair["low"].iloc[0] != pair["high"].iloc[0]:
                n_near[theirs] += copies[part] @ near
            for i, found in zip(part, near, strict=True):
                joined[i] = ids[joining(group, i, theirs[found])].tolist()
        return pd.DataFrame({"vec_id": ids, "n_near": n_near, "joined": joined})
    return run


def _compare(vectors: DataFrame, sample: np.ndarray, total: int, least: float) -> DataFrame:
    """What _search returns, from comparing all vectors that can be in range.

    Blocks are parts of clusters. Two blocks meet in a task of their own unless their clusters lie too far
    apart for any link.
    """
    spark = vectors.sparkSession
    middle = centres(sample, max(1, min(MOST_CLUSTERS, -(-total // PAIRED), len(sample))))
    dealt = stored(vectors.mapInPandas(_homes(middle), "vec_id long, copies long, embedding array<double>, cluster long, "
                                                       "angle double"), "vector_homes")
    clusters = dealt.groupBy("cluster").agg(F.count("*").alias("n"), F.max("angle").alias("angle")).toPandas()
    return _summed(dealt.drop("angle").mapInPandas(_meetings(clusters, middle, least), "low long, high long, block long, vec_id long, "
                                                                                       "copies long, embedding array<double>")
                   .groupBy("low", "high").applyInPandas(_met(least), "vec_id long, n_near long, joined array<long>"), "compared_vectors")


def _meetings(clusters: pd.DataFrame, middle: np.ndarray, least: float):
    """Send each vector to the meetings of its block with every block that can hold a vector in range.

    Blocks are parts of clusters and numbered through them; ``clusters`` has at most MOST_CLUSTERS rows.
    """
    parts = (-(-clusters["n"] // PAIRED)).to_numpy()
    first = np.cumsum(parts) - parts
    own, reach = middle[clusters["cluster"]], clusters["angle"].to_numpy()
    near = np.arccos(np.clip(own @ own.T, -1, 1)) - reach[:, None] - reach <= np.arccos(least) + 1e-6
    place = {c: i for i, c in enumerate(clusters["cluster"])}

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = batch["cluster"].map(place).to_numpy(np.int64)
            block = first[at] + mix(batch["vec_id"].to_numpy().astype(np.uint64)).astype(np.int64) % parts[at]
            for (i, b), rows in batch.drop(columns="cluster").assign(block=block).groupby([at, block]):
                for other in np.concatenate([np.arange(first[j], first[j] + parts[j]) for j in np.flatnonzero(near[i])]):
                    yield rows.assign(low=min(b, other), high=max(b, other))
    return run


def audited_recall(vectors: DataFrame, found: DataFrame, least: float = COSINE, audited: int = AUDITED) -> float:
    """Share of the true links of about ``audited`` vectors, compared with all others, that were found."""
    chosen = vectors.orderBy(F.xxhash64("vec_id")).limit(audited).toPandas()
    if chosen.empty:
        return 1.0
    ids, rows = chosen["vec_id"].to_numpy(), unit_rows(chosen["embedding"])

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                near = (rows @ unit_rows(batch["embedding"]).T >= least) & (ids[:, None] != batch["vec_id"].to_numpy())
                yield pd.DataFrame({"vec_id": ids, "n": (near * batch["copies"].to_numpy()).sum(axis=1)})

    true = vectors.mapInPandas(run, "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n"))
    hit, all_ = true.join(found, "vec_id").agg(F.sum(F.least("n", "n_near")), F.sum("n")).first()
    return hit / all_ if all_ else 1.0


def near_duplicate_vectors(embeddings: DataFrame, least: float = COSINE) -> DataFrame:
    """Link (vec_id, embedding) rows whose cosine is at least ``least``, and group what links join.

    Returns per vector vec_id, n_links (other vectors linked directly), component_id (smallest vec_id
    reachable) and kept (it is that vector). Vectors that are null, zero, hold null or non-finite
    components or differ in length from the most common one link with nothing. Equal vectors are
    searched once. If an audit finds that the search missed too many links, all vectors are compared.
    """
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = rows.where(F.col("embedding").isNotNull() & ~odd & F.exists("embedding", lambda x: x != 0))
    length = valid.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    alone = F.lit(0).cast("long")
    if length is None:
        return rows.select("vec_id", alone.alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    valid = valid.where(F.size("embedding") == length[0])
    distinct = stored(valid.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                      .select("vec_id", "copies", "embedding"), "distinct_vectors")
    total = distinct.count()
    sample = distinct.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(total)) < SAMPLE).select("embedding").toPandas()
    count = max(1, min(MOST_CLUSTERS, -(-total // CLUSTER_VECTORS), len(sample)))
    units = unit_rows(sample["embedding"])
    found = _search(distinct, centres(units, count), min(OVERLAP, count), least)
    if audited_recall(distinct, found, least) < RECALL:
        found = _compare(distinct, units, total, least)
    groups = stored(connected_components(found.select(F.col("vec_id").alias("src"), F.explode("joined").alias("dst"))),
                    "vector_groups")
    classes = stored(distinct.join(found, "vec_id").join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
                     .select("embedding", (F.col("n_near") + F.col("copies") - 1).alias("n_links"),
                             F.coalesce("component_id", "vec_id").alias("component_id")), "vector_classes")
    linked = valid.join(classes, "embedding").select("vec_id", "n_links", "component_id")
    rest = rows.join(valid.select("vec_id"), "vec_id", "left_anti").select("vec_id", alone, "vec_id")
    return linked.union(rest).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all stored embeddings."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
