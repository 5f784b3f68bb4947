"""Exact Jaccard similarity self-join of documents on word shingles, using prefix trees.

The ordered sets (`shingle_sets`) are partitioned into bounded-size blocks, and each block is
indexed in a trie (`prefix_tree`). Blocks are assigned by MinHash, so a first, local pass finds most
similar pairs. To guarantee that no link is missed, each set then probes every block that shares a
token with its prefix, the part of the set that any similar set must overlap (prefix filtering).

When clustering, a set skips blocks that the local pass has already connected it to. The cost of a
large near-duplicate cluster is therefore linear in its size rather than quadratic.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions.generators import explode_rows
from matchform.llm import arrays
from matchform.llm.prefix_tree import PrefixTree, WeightedSets
from matchform.llm.shingle_sets import DIGEST_COLUMNS, PreparedSets, prepare_sets
from matchform.operators.components import connected_components
from matchform.session import repartition_across_cores
from matchform.sources.scratch import materialize_and_clean_up, materialize

# Token budget for a trie and for each batch of probes. Each set adds an overhead of 100 tokens.
BLOCK_TOKENS = 100_000
_TOKENS_PER_SET = 100

_BLOCK_KEYS = ["home", "part"]
_CELL_KEYS = [*_BLOCK_KEYS, "share"]
_SET_COLUMNS = ["set_id", "size", "tokens"]
_TEXT_KEYS = ["doc_id", "text_hash"]

# Sentinel for multiple labels. Labels are set ids, which are never negative.
_MULTIPLE = -1


def cluster_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    percent: int = 75,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return each `doc_id` with its `n_shingles` and `component_id`, its cluster's smallest id.

    Two documents are linked if their sets of `width`-word shingles have a Jaccard similarity of at
    least `percent` / 100. Null texts and texts with no words are never linked. Rows with a null
    `doc_id` are dropped. Rows sharing an id are aggregated into one, with the largest set size and
    smallest component id. Only `doc_id` and `text` are read. Empty input returns an empty result.
    """

    def build_clusters() -> DataFrame:
        return (
            _assign_clusters(documents, width, percent, block_tokens)
            .groupBy("doc_id")
            .agg(
                F.max("size").alias("n_shingles"),
                F.min(F.coalesce("first.doc_id", "doc_id")).alias("component_id"),
            )
        )

    return materialize_and_clean_up(documents.sparkSession, build_clusters)


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Deduplicate to one row per cluster, keeping the smallest `doc_id` and all columns.

    Exact duplicate rows are kept once, and different texts with the same id are evaluated
    independently. Rows with a null `doc_id` or no words are not clustered and are always kept.
    """

    def find_duplicates() -> DataFrame:
        is_first = (F.col("first") == F.struct(*_TEXT_KEYS)).alias("is_first")
        members = _assign_clusters(documents, width, percent, BLOCK_TOKENS).filter(
            F.col("size") > 0
        )
        text_counts = members.groupBy(*_TEXT_KEYS, is_first).count()
        return text_counts.filter(~F.col("is_first") | (F.col("count") > 1))

    duplicates = materialize_and_clean_up(documents.sparkSession, find_duplicates)
    rows = documents.select(
        F.col("doc_id").cast("long"), F.xxhash64("text"), F.struct("*")
    ).toDF(*_TEXT_KEYS, "row")
    deduped = rows.join(duplicates, _TEXT_KEYS, "left_anti")
    repeated = duplicates.filter("is_first")
    if not repeated.isEmpty():
        deduped = deduped.union(
            rows.join(repeated, _TEXT_KEYS, "left_semi").dropDuplicates(_TEXT_KEYS)
        )
    return deduped.select("row.*")


def find_similar_pairs(
    documents: DataFrame,
    width: int = 5,
    percent: int = 75,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return all similar pairs of distinct sets: `doc_id` < `other_id`, `overlap` and `similarity`.

    Each set is identified by the first document that has it. Nulls and duplicate ids are handled as
    in `cluster_near_duplicates`. The output is quadratic in the size of a near-duplicate cluster.
    """

    def build_pairs() -> DataFrame:
        sets = prepare_sets(documents, width, percent)
        union_size = F.col("one.size") + F.col("other.size") - F.col("overlap")
        return _links_with_metadata(sets, percent, block_tokens).select(
            F.least("one.doc_id", "other.doc_id").alias("doc_id"),
            F.greatest("one.doc_id", "other.doc_id").alias("other_id"),
            "overlap",
            (F.col("overlap") / union_size).alias("similarity"),
        )

    return materialize_and_clean_up(documents.sparkSession, build_pairs)


def count_links(
    documents: DataFrame,
    width: int = 5,
    percent: int = 75,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """For each row with a `doc_id`, return its `representative` in `find_similar_pairs` and
    `n_links`, the number of other rows it links to. Identical sets are counted without pairing.
    """

    def build_link_counts() -> DataFrame:
        sets = prepare_sets(documents, width, percent)
        both_directions = explode_rows(
            {"set": F.col(src), "n_links": F.col(dst)["n_rows"]}
            for src, dst in (("one", "other"), ("other", "one"))
        )
        duplicate_counts = sets.distinct.select(F.struct("*"), F.col("n_rows") - 1)
        totals = (
            _links_with_metadata(sets, percent, block_tokens)
            .select(both_directions)
            .union(duplicate_counts)
            .select("set.*", "n_links")
            .groupBy(*DIGEST_COLUMNS, F.col("doc_id").alias("first"))
            .agg(F.sum("n_links").alias("n_links"))
        )
        return sets.documents.join(materialize(totals), DIGEST_COLUMNS, "left").select(
            "doc_id",
            F.coalesce("first", "doc_id").alias("representative"),
            F.zeroifnull("n_links").alias("n_links"),
        )

    return materialize_and_clean_up(documents.sparkSession, build_link_counts)


def _assign_clusters(
    documents: DataFrame, width: int, percent: int, block_tokens: int
) -> DataFrame:
    """Annotate each row that has an id with its set `size` and cluster representative (`first`)."""
    sets = prepare_sets(documents, width, percent)
    blocks = materialize(_blocks(sets.ordered, block_tokens))
    join_args = _spanning_links, percent, "set_id long, other_id long"
    local_components = connected_components(
        _join_cells(_build_local_cells(blocks), *join_args)
    )
    labelled = blocks.join(local_components.toDF("set_id", "label"), "set_id", "left")
    labelled = labelled.withColumn("label", F.coalesce("label", "set_id"))
    cross_links = _join_cells(
        _build_cross_block_cells(labelled, percent, block_tokens), *join_args
    )
    representatives = _select_representatives(
        sets.distinct, connected_components(local_components.union(cross_links))
    )
    return sets.documents.join(materialize(representatives), DIGEST_COLUMNS, "left")


def _links_with_metadata(
    sets: PreparedSets, percent: int, block_tokens: int
) -> DataFrame:
    """Return each link once, with its `overlap` and `sets.distinct` rows as `one` and `other`."""
    blocks = materialize(_blocks(sets.ordered, block_tokens).filter("is_listed"))
    cross_cells = _build_cross_block_cells(
        blocks.withColumn("label", F.col("set_id")), percent, block_tokens
    )
    cells = _build_local_cells(blocks).unionByName(cross_cells)
    links = _join_cells(
        cells, _all_links, percent, "one_id long, other_id long, overlap long"
    )
    metadata = sets.distinct.filter("may_link").select("set_id", F.struct("*"))
    for side in ("one", "other"):
        links = links.join(metadata.toDF(f"{side}_id", side), f"{side}_id")
    return links


def _load() -> Column:
    return F.size("tokens") + _TOKENS_PER_SET


def _blocks(sets: DataFrame, block_tokens: int) -> DataFrame:
    """Return one row per set and block.

    An oversized MinHash bucket (`home`) is split into parts, and its most typical set is replicated
    to every part to connect them. Each set is exposed to cross-block probes (`is_listed`) in
    exactly one of its blocks.
    """
    bucketed = sets.select(
        *_SET_COLUMNS, "typicality", F.posexplode("homes").alias("choice", "home")
    )
    bucket_stats = bucketed.groupBy("home").agg(
        F.ceil(F.sum(_load()) / block_tokens).alias("n_parts"),
        F.max_by("set_id", "typicality").alias("typical"),
        F.count("*").alias("n_sets"),
    )
    assigned_part = F.pmod(F.xxhash64("set_id", "home"), F.col("n_parts"))
    parts = F.when(
        F.col("set_id") == F.col("typical"), F.sequence(F.lit(0), F.col("n_parts") - 1)
    ).otherwise(F.array(assigned_part))
    is_listed = (F.col("choice") == 0) & (F.col("part") == assigned_part)
    return (
        bucketed.join(materialize(bucket_stats), "home")
        .withColumn("part", F.explode(parts))
        .select(*_BLOCK_KEYS, *_SET_COLUMNS, "n_sets", is_listed.alias("is_listed"))
    )


def _build_local_cells(blocks: DataFrame) -> DataFrame:
    """Build a self-join cell for each block, separate from its cross-block cells."""
    roles = {
        "share": F.lit(-1).cast("long"),
        "is_stored": F.lit(True),
        "is_probe": F.lit(True),
    }
    return (
        blocks.filter(F.col("n_sets") > 1)
        .select(*_BLOCK_KEYS, *_SET_COLUMNS)
        .withColumns(roles)
    )


def _build_cross_block_cells(
    labelled: DataFrame, percent: int, block_tokens: int
) -> DataFrame:
    """Group each block with the sets that probe it from other blocks.

    A heavily probed block is replicated, and its probes are salted across the replicas by `share`.
    """
    primary_sets = materialize(labelled.filter("is_listed"))
    candidates = materialize(_find_candidate_blocks(primary_sets, percent))
    n_shares = F.ceil(F.sum("load") / block_tokens).alias("n_shares")
    replica_counts = materialize(candidates.groupBy(*_BLOCK_KEYS).agg(n_shares))
    build_side = primary_sets.join(replica_counts, _BLOCK_KEYS).withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("n_shares") - 1))
    )
    probe_side = (
        candidates.join(replica_counts, _BLOCK_KEYS)
        .withColumn("share", F.pmod(F.xxhash64("set_id"), F.col("n_shares")))
        .join(primary_sets.select(*_SET_COLUMNS), "set_id")
    )

    def tag_join_side(df: DataFrame, is_stored: bool) -> DataFrame:
        roles = {"is_stored": F.lit(is_stored), "is_probe": F.lit(not is_stored)}
        return df.select(*_CELL_KEYS, *_SET_COLUMNS).withColumns(roles)

    return tag_join_side(build_side, True).unionByName(tag_join_side(probe_side, False))


def _find_candidate_blocks(primary_sets: DataFrame, percent: int) -> DataFrame:
    """Find other blocks that may hold a similar set of equal or smaller size with another `label`.

    The overlap of two sets is bounded by what either has `remaining` at their first common token.
    Tokens are joined to labels first and to blocks second, so a set never fans out over the many
    blocks of its own cluster.
    """
    tokens = primary_sets.select(
        *_BLOCK_KEYS,
        "set_id",
        "size",
        "label",
        _load().alias("load"),
        F.inline("tokens"),
    )

    def could_match(smaller_size: Column) -> Column:
        can_reach_threshold = (100 + percent) * F.col("remaining") >= percent * (
            F.col("size") + smaller_size
        )
        return can_reach_threshold & (smaller_size <= F.col("size"))

    block_label = F.when(F.min("label") == F.max("label"), F.min("label")).otherwise(
        _MULTIPLE
    )
    inverted_index = materialize(
        tokens.filter(could_match(F.col("size")))
        .groupBy("token", *_BLOCK_KEYS)
        .agg(block_label.alias("host_label"), F.min("size").alias("min_size"))
        .select("token", "host_label", F.struct(*_BLOCK_KEYS, "min_size").alias("host"))
    )
    token_labels = materialize(inverted_index.drop("host").distinct())
    is_other_block = (F.col("host.home") != F.col("home")) | (
        F.col("host.part") != F.col("part")
    )
    return (
        tokens.filter(100 * F.col("remaining") >= percent * F.col("size"))
        .join(token_labels, "token")
        .filter(F.col("label") != F.col("host_label"))
        .join(inverted_index, token_labels.columns)
        .filter(is_other_block & could_match(F.col("host.min_size")))
        .select("host.home", "host.part", "set_id", "load")
        .distinct()
    )


def _join_cells(
    cells: DataFrame, find_links: Callable, percent: int, schema: str
) -> DataFrame:
    grouped = repartition_across_cores(cells, *_CELL_KEYS).groupBy(*_CELL_KEYS)
    return grouped.applyInArrow(lambda cell: find_links(percent, cell), schema)


def _find_matches(percent: int, cell: pa.Table) -> Iterator[tuple]:
    """Build and probe the cell's trie. Matches identify sets by their row index in the cell."""
    token_lists = cell["tokens"].combine_chunks()
    entries = token_lists.flatten()
    frequencies, global_ids, weights = (
        np.asarray(entries.field(name)) for name in ("n_holders", "token", "weight")
    )
    order = np.lexsort((global_ids, frequencies))
    is_new_token = arrays.is_run_start(global_ids[order])
    local_ids = np.empty_like(order)
    local_ids[order] = np.cumsum(is_new_token) - 1
    offsets = arrays.lengths_to_offsets(np.asarray(token_lists.value_lengths()))
    sets = WeightedSets(
        local_ids, offsets, weights[order[is_new_token]], np.asarray(cell["size"])
    )
    tree = PrefixTree(sets, np.flatnonzero(cell["is_stored"]))
    return tree.matches(np.flatnonzero(cell["is_probe"]), percent)


def _spanning_links(percent: int, cell: pa.Table) -> pa.Table:
    """Return at most one link per set, preserving the connected components of the matches."""
    ids = np.asarray(cell["set_id"])
    roots = np.arange(len(cell))
    for build_row, probe_rows, _ in _find_matches(percent, cell):
        if (roots[probe_rows] != roots[build_row]).any():
            roots[np.isin(roots, roots[probe_rows])] = roots[build_row]
    is_non_root = roots != np.arange(len(cell))
    return pa.table({"set_id": ids[is_non_root], "other_id": ids[roots[is_non_root]]})


def _all_links(percent: int, cell: pa.Table) -> pa.Table:
    """Return the cell's links. Equal-size sets match both ways, so only the larger id emits one."""
    ids = np.asarray(cell["set_id"])
    sizes = np.asarray(cell["size"])
    links = [np.zeros((3, 0), np.int64)]
    for build_row, probe_rows, overlaps in _find_matches(percent, cell):
        should_emit = (sizes[probe_rows] > sizes[build_row]) | (
            ids[probe_rows] > ids[build_row]
        )
        links.append(
            np.stack(np.broadcast_arrays(ids[build_row], ids[probe_rows], overlaps))[
                :, should_emit
            ]
        )
    return pa.table(list(np.hstack(links)), ["one_id", "other_id", "overlap"])


def _select_representatives(
    distinct_sets: DataFrame, components: DataFrame
) -> DataFrame:
    """Map each set's digest to the id and text hash of the `first` document in its cluster."""
    labels = components.toDF("set_id", "label")
    text_key = F.struct(*_TEXT_KEYS)
    linked = distinct_sets.filter("may_link").join(labels, "set_id")
    representatives = materialize(
        linked.groupBy("label").agg(F.min(text_key).alias("first"))
    )
    assigned = distinct_sets.join(
        labels.join(representatives, "label"), "set_id", "left"
    )
    return assigned.select(
        *DIGEST_COLUMNS, F.coalesce("first", text_key).alias("first")
    )
