"""Approximate top-k recommendation over a stored, clustered index of the candidates.

Candidates (items) are clustered with MLlib's ``KMeans`` and stored by cluster.
For a query vector q and a cluster with centre mu and radius r, every member x
obeys ``q.x <= q.mu + |q| r``; a query is sent to the clusters where this bound is
highest, and meets only their members.  So a listed rating is always the true
dot product; what may be missed is an item in a cluster not visited.

How many clusters to visit is worked out from a sample of queries, whose exact
lists show in which clusters the best candidates lie.  Only centres and sizes
go through the driver.  The candidates may be as many as storage holds, and
no task holds more than a piece of a cluster.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorkit.operators import approx_kernel
from factorkit.operators._shipping import ship_by_value
from factorkit.operators.topk import _collect_matrix, _rows_bytes, _vectors, top_k_by_dot
from factorkit.session import stored

ship_by_value(approx_kernel)

#: Centres are fitted to about so many candidates at most; all candidates are indexed.
FIT_ROWS = 100_000
MOST_CLUSTERS = 4096
#: Candidates in a piece of a cluster, and queries that meet it in one task, at most (about).
PIECE = 50_000
QUERIES = 1_000_000


@dataclass
class Index:
    """Candidates by ``piece`` of their cluster, and what the driver knows of each cluster."""

    members: DataFrame
    centres: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray
    first: np.ndarray
    pieces: np.ndarray


def build_index(candidates: DataFrame, rank: int, n: int, seed: int = 42) -> Index:
    """Cluster and store the ``n`` candidates (``cid``, ``v``), about the square root of ``n`` in a cluster."""
    sample = stored(candidates.sample(fraction=min(1.0, FIT_ROWS / n), seed=seed).select("v").distinct(), "index-sample")
    clusters = min(MOST_CLUSTERS, math.isqrt(n), sample.count())
    if clusters < 2:  # too little to cluster
        centres = np.array(candidates.first().v)[None]
    else:
        kmeans = KMeans(k=clusters, seed=seed, maxIter=10)
        centres = np.array(kmeans.fit(sample.select(array_to_vector("v").alias("features"))).clusterCenters())
    members = candidates.mapInArrow(approx_kernel.assign_batches(centres, rank), "cid bigint, v array<double>, cluster int, apart double")
    members = stored(members, "clustered")
    known = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.max("apart").alias("radius")).toArrow()
    sizes, radii = np.zeros(len(centres), np.int64), np.zeros(len(centres))
    at = known["cluster"].to_numpy()
    sizes[at], radii[at] = known["n"].to_numpy(), known["radius"].to_numpy()
    pieces = -(-sizes // PIECE)
    first = np.cumsum(pieces) - pieces
    own, start = (F.get(F.lit(x.tolist()), F.col("cluster")) for x in (pieces, first))
    piece = (start + F.pmod(F.xxhash64("cid"), own)).cast("int")
    return Index(members.select(piece.alias("piece"), "cluster", "cid", "v"), centres, radii, sizes, first, pieces)


def probes_for(sample: DataFrame, candidates: DataFrame, index: Index, k: int, rank: int, target: float) -> int:
    """How many clusters the sampled queries must visit to find the share ``target`` of their exact lists.

    The sample goes to the candidates, so that no task holds all of these.
    """
    lists = top_k_by_dot(sample, candidates, k, rank, "qid", "cid", vec_col="v", broadcast_bytes=_rows_bytes(sample.count(), rank))
    best = lists.select("qid", F.explode("recommendations.cid").alias("cid")).join(index.members, "cid").select("qid", "cluster").toArrow()
    ids, Q = _collect_matrix(sample, "qid", rank)
    if not len(best):
        return 1
    order = approx_kernel.visiting_order(Q, index.centres, index.radii)
    places = np.argsort(order, axis=1)[np.searchsorted(ids, best["qid"].to_numpy()), best["cluster"].to_numpy()]
    return int(np.sort(places)[math.ceil(target * len(places)) - 1]) + 1


def approx_top_k_by_dot(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    rank: int,
    query_id: str,
    cand_id: str,
    vec_col: str = "factors",
    target_recall: float = 0.95,
    sample_size: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """``(query_id, recommendations array<struct<cand_id, rating>>)``, approximately the top k.

    Ids are distinct and vectors valid.  Lists are as long as exact ones.
    """
    q = _vectors(queries, query_id, vec_col, "qid")
    c = _vectors(candidates, cand_id, vec_col, "cid")
    n_q, n_c = q.count(), c.count()
    if not n_c or not n_q:
        return top_k_by_dot(queries, candidates, k, rank, query_id, cand_id, vec_col)  # empty lists, or none
    index = build_index(c, rank, n_c, seed)
    sample = stored(q.sample(fraction=min(1.0, sample_size / n_q), seed=seed), "sampled-queries")
    probes = probes_for(sample, c, index, k, rank, target_recall)

    # A query visits a piece once, so salts bound the queries of a task whatever clusters they prefer.
    salts = -(-n_q // QUERIES)
    send = approx_kernel.send_batches(index.centres, index.radii, index.sizes, index.first, index.pieces, probes, k, salts, rank)
    rows = "piece int, salt int, asks boolean, id bigint, v array<double>"
    members = index.members.select("piece", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"), F.lit(False).alias("asks"), F.col("cid").alias("id"), "v")
    met = members.unionByName(q.mapInArrow(send, rows)).repartition("piece", "salt").sortWithinPartitions("piece", "salt", "asks")
    found = met.mapInArrow(approx_kernel.search_batches(k, rank), "qid bigint, found array<struct<loss: double, cid: bigint>>")
    best = F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k)
    named = F.transform(best, lambda x: F.struct(x["cid"].alias(cand_id), (-x["loss"]).alias("rating")))
    return found.groupBy(F.col("qid").alias(query_id)).agg(named.alias("recommendations"))
