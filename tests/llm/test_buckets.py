from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quartermill.llm.buckets import build_similarity_edges, with_component_aggregates
from tests.support import bag


def test_large_near_duplicate_cluster_scales_linearly_without_missing_outlier_matches(
    spark,
):
    """Nodes below 5,000 all match. Node 5,000 matches only node 77, 5,001 matches 5,002, and 5,003 is isolated."""
    rows_compared = spark.sparkContext.accumulator(0)

    def compute_match_matrix(rows):
        rows_compared.add(len(rows))
        nodes = rows["node"].to_numpy()
        low = np.minimum.outer(nodes, nodes)
        high = np.maximum.outer(nodes, nodes)
        return (
            (high < 5_000)
            | (low == 77) & (high == 5_000)
            | (low == 5_001) & (high == 5_002)
        )

    nodes = spark.range(5_004).toDF("node")
    edges = build_similarity_edges(
        nodes.selectExpr("node", "explode(array(1L, 2L)) AS bucket"),
        compute_match_matrix,
        block_rows=50,
    )
    assert rows_compared.value < 3 * 2 * 5_004
    components = with_component_aggregates(nodes, edges, F.min("node").alias("lowest"))
    assert bag(components, "lowest") == Counter({(0,): 5_001, (5_001,): 2, (5_003,): 1})
