"""Distributed connected components for graphs that may not fit on a single machine."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from gaugeline.plans.lookups import join_lookup
from gaugeline.plans.sizing import materialize

_EDGE_SCHEMA = "id BIGINT, component BIGINT"


def connected_components(pairs: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Label each ``id`` in the two columns of ``pairs`` with its ``component``, the smallest reachable id.

    The smallest id itself has no row. Each iteration hash-partitions the edges by their larger endpoint
    into groups of about ``edges_per_task``, contracts each group to stars and applies one pointer-jumping
    step, so long chains shrink geometrically. Edges are also contracted before the shuffle to reduce skew
    from high-degree vertices.
    """
    edges = materialize(
        pairs.toDF("id", "component").select(
            col("id").cast("long"), col("component").cast("long")
        )
    )
    while True:
        n_groups = max(-(-edges.count() // edges_per_task), 1)
        contracted = edges.mapInArrow(
            lambda batches: map(_to_star_edges, batches), _EDGE_SCHEMA
        )
        groups = contracted.groupBy(pmod(xxhash64("id"), lit(n_groups)))
        stars = materialize(
            groups.applyInArrow(
                lambda group: pa.table(_to_star_edges(group)), _EDGE_SCHEMA
            )
        )
        if n_groups == 1:
            return stars
        parents = stars.groupBy("id").agg(
            F.min("component").alias("above"), F.max("component").alias("other")
        )
        with_ancestors = join_lookup(
            stars,
            parents.select(col("id").alias("component"), "above"),
            "component",
            "left",
        )
        if (
            with_ancestors.filter(col("above").isNotNull()).isEmpty()
            and parents.filter("above < other").isEmpty()
        ):
            return stars.distinct()
        edges = materialize(
            with_ancestors.select(
                "id", coalesce("above", "component").alias("component")
            )
        )


def _to_star_edges(edges: pa.RecordBatch | pa.Table) -> pa.RecordBatch:
    """Contract ``edges`` so that each non-root id points directly to the smallest id in its local component."""
    endpoint_ids = np.concatenate(
        [edges["id"].to_numpy(), edges["component"].to_numpy()]
    )
    ids, indices = np.unique(endpoint_ids, return_inverse=True)
    endpoints = indices.reshape(2, -1)
    root = np.arange(len(ids))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    is_child = root != np.arange(len(ids))
    return pa.record_batch({"id": ids[is_child], "component": ids[root[is_child]]})
