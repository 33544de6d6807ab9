"""Near-duplicate embeddings: a small-world graph per shard, searched by every vector.

Equal vectors are searched once. The others are dealt into shards, each with a graph whose beam
width is doubled until an audit finds nearly all vectors at the wanted cosine. Blocks of
vectors then search every shard; a beam that ends full of links is widened, so a large group
of copies is found whole. Links are confirmed in double precision and counted. Only a spanning
tree of the links of each block leaves its task, and the trees are united.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.small_world import SmallWorld
from revlens.sources.storage import cut_lineage

SHARDS = 8  # at least; more where a shard would hold over SHARD_VECTORS
SHARD_VECTORS = 200_000
BLOCK_VECTORS = 1_500  # at least, once there are several blocks
RECALL = 0.995


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one in double precision."""
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)  # keeps squares of extreme values finite
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def _roots(first: np.ndarray, second: np.ndarray, count: int) -> np.ndarray:
    """Smallest node connected to each of ``count`` nodes by the links."""
    root = np.arange(count)
    while True:
        lowest, before = np.minimum(root[first], root[second]), root.copy()
        np.minimum.at(root, first, lowest)
        np.minimum.at(root, second, lowest)
        root = root[root]
        if (root == before).all():
            return root


def _every(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))


def links_in_shard(
    graph: SmallWorld, exact: np.ndarray, queries: np.ndarray, cosine: float, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """All (query, node) pairs found with at least the given cosine, in double precision."""
    pairs, left = [], np.arange(len(queries))
    while left.size:
        width = min(width, len(exact))
        wider = []
        for at in range(0, left.size, 256):
            some = left[at : at + 256]
            nodes, cosines = graph.search(queries[some].astype(np.float32), width)
            near = (cosines >= cosine - 1e-4) & (nodes >= 0)
            full = near[:, -1] & (width < len(exact))
            wider.append(some[full])
            row, place = np.nonzero(near & ~full[:, None])
            query, node = some[row], nodes[row, place]
            linked = np.einsum("pd,pd->p", queries[query], exact[node]) >= cosine
            pairs.append((query[linked], node[linked]))
        left, width = np.concatenate(wider), 4 * width
    return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])


def near_vectors(embeddings: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Links and components of ``embeddings`` (vec_id, embedding) by cosine similarity.

    Returns one row per row: vec_id, n_links (other rows at the given cosine or above) and
    component_id (the smallest vec_id that links reach). Vectors that are null, zero or hold a
    null or non-finite component, and vectors of different lengths, are never linked. Other
    columns are ignored.
    """
    wide = F.transform("embedding", lambda x: x.cast("double"))
    valid = F.forall(wide, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(
        wide, lambda x: x != 0
    )
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.when(F.coalesce(valid, F.lit(False)), wide).alias("vector")
    )
    distinct = cut_lineage(
        rows.where("vector is not null")
        .groupBy("vector")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .select("vec_id", "copies", "vector", F.size("vector").alias("size"), F.xxhash64("vector").alias("key"))
    )
    count = distinct.count()
    shards = max(SHARDS, -(-count // SHARD_VECTORS))
    # Blocks grow up to the size of a shard, so moving the graphs costs no more than moving the queries.
    blocks = min(shards, max(1, -(-count // BLOCK_VECTORS)))

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("key")
        exact = _unit(np.stack(shard["vector"]))
        graph, width = SmallWorld.build(exact.astype(np.float32)), 16
        while width < len(exact) and graph.audit(cosine, width) < RECALL:
            width *= 2
        packed = pickle.dumps((graph.layers, exact, shard["key"].to_numpy(), shard["copies"].to_numpy(), width))
        return pd.DataFrame({"size": shard["size"].iloc[:1], "shard": shard["shard"].iloc[:1], "graph": [packed]})

    def search(graph: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if graph.empty or block.empty:
            return pd.DataFrame({"key": [], "links": [], "root": []})
        layers, exact, keys, copies, width = pickle.loads(graph["graph"].iloc[0])
        world = SmallWorld(exact.astype(np.float32), layers)
        own = block["key"].to_numpy()
        query, node = links_in_shard(world, exact, _unit(np.stack(block["vector"])), cosine, width)
        others = own[query] != keys[node]
        query, node = query[others], node[others]
        links = np.bincount(query, weights=copies[node], minlength=len(own)).astype(np.int64)
        names, code = np.unique(np.concatenate([own, keys]), return_inverse=True)
        root = _roots(code[: len(own)][query], code[len(own) :][node], len(names))
        counted = pd.DataFrame({"key": own, "links": links, "root": names[root[code[: len(own)]]]})
        reached = np.unique(code[len(own) :][node])
        return pd.concat([counted, pd.DataFrame({"key": names[reached], "links": 0, "root": names[root[reached]]})])

    shard = F.pmod(F.xxhash64("key", F.lit("shard")), F.lit(shards))
    graphs = cut_lineage(
        distinct.withColumn("shard", shard)
        .groupBy("size", "shard")
        .applyInPandas(build, "size int, shard long, graph binary")
    )
    place = ["size", "shard", "block"]
    queries = distinct.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks))).withColumn("shard", _every(shards))
    found = cut_lineage(
        graphs.withColumn("block", _every(blocks))
        .groupBy(place)
        .cogroup(queries.groupBy(place))
        .applyInPandas(search, "key long, links long, root long")
    )
    groups = connected_components(found.select("key", "root"))
    linked = (
        distinct.join(found.groupBy("key").agg(F.sum("links").alias("links")), "key")
        .join(groups.withColumnRenamed("node", "key"), "key", "left")
        .withColumn("component", F.coalesce("component", "key"))
    )
    smallest = linked.groupBy("component").agg(F.min("vec_id").alias("smallest"))
    answers = linked.join(smallest, "component").select(
        "vector", (F.col("links") + F.col("copies") - 1).alias("links"), "smallest"
    )
    return rows.join(answers, "vector", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("smallest", "vec_id").alias("component_id"),
    )
