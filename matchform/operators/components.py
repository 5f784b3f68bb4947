"""Connected components of a graph given as an edge list.

Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each iteration maps every node to a
representative, the node with the lowest hash among itself and its neighbors, and rewrites the
edges to connect the representatives. A constant fraction of the nodes is eliminated each time, so
even a long chain takes only O(log n) iterations, and a clique collapses in one.
"""

from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.sources.scratch import materialize

# Once at most this many edges remain, finish with union-find in a single task.
MAX_LINKS_PER_TASK = 100_000

_ENDPOINT_COLUMNS = ("one", "other")


def connected_components(
    links: DataFrame, max_links_per_task: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Label each non-isolated `node` with a representative member of its `component`.

    `links` must have two columns of the same type. Self-loops and null endpoints are ignored.
    """
    links = _distinct_links(links)
    mappings = []
    for iteration in count():
        representatives = materialize(_choose_representatives(links, seed=iteration))
        mappings.append(representatives)
        for endpoint in _ENDPOINT_COLUMNS:
            links = links.join(
                representatives.toDF(endpoint, f"{endpoint}_leader"), endpoint
            ).drop(endpoint)
        links = _distinct_links(links)
        n_links = links.count()
        if n_links <= max_links_per_task:
            break
    if n_links:
        mappings.append(
            links.groupBy().applyInArrow(_merge_links, representatives.schema)
        )

    # Compose in reverse to join the small mappings first and the full node table only once.
    labels = mappings.pop()
    for representatives in reversed(mappings):
        joined = representatives.join(
            labels.toDF("component", "final"), "component", "left"
        )
        label = F.coalesce("final", "component").alias("component")
        labels = materialize(joined.select("node", label))
    return labels


def _distinct_links(links: DataFrame) -> DataFrame:
    valid_links = links.toDF(*_ENDPOINT_COLUMNS).filter(F.col("one") != F.col("other"))
    return materialize(
        valid_links.select(F.least(*_ENDPOINT_COLUMNS), F.greatest(*_ENDPOINT_COLUMNS))
        .toDF(*_ENDPOINT_COLUMNS)
        .distinct()
    )


def _choose_representatives(links: DataFrame, seed: int) -> DataFrame:
    sort_keys = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in _ENDPOINT_COLUMNS
    )
    candidates = links.select(
        F.least(*sort_keys).alias("offer"),
        F.explode(F.array(*_ENDPOINT_COLUMNS)).alias("node"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _merge_links(links: pa.Table) -> pa.Table:
    """Run union-find in memory over a bounded number of edges."""
    parents: dict = {}

    def find(node):
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for src, dst in zip(
        *(links[endpoint].to_pylist() for endpoint in _ENDPOINT_COLUMNS)
    ):
        parents[find(src)] = find(dst)
    schema = pa.schema(dict.fromkeys(("node", "component"), links["one"].type))
    return pa.table([list(parents), [find(node) for node in parents]], schema=schema)
