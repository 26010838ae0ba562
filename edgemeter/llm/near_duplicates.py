"""Near-duplicate clustering with Order MinHash, verified by banded alignment.

Two texts are linked if they share a sketch and their alignment meets the similarity threshold.
Clusters are the connected components of these links. Texts that share a sketch form a bucket, which
can be arbitrarily large and is never expanded into all pairs:

1. Texts with the same words are deduplicated into one node.
2. Each node is aligned with the hub of each of its buckets: the member with the largest total
   bucket size.
3. A bucket is resolved if all its pairs were checked or all its members are in one cluster. For the
   rest, an exact prefix filter on the rarest shingles finds candidate links between clusters.
4. Where many candidates remain, each text is compared with its most likely matches first. One link
   is enough to join a cluster, so only unmatched texts are compared with all their candidates.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgemeter.llm.batches import apply_elementwise
from edgemeter.llm.corpus import (
    join_document_results,
    document_key,
    select_kept_rows,
    text_bytes,
)
from edgemeter.llm.order_minhash import OrderMinHash
from edgemeter.operators.graph import find_component_roots
from edgemeter.operators.joins import broadcast_if_small, join_lookup, join_salted
from edgemeter.operators.ranking import top_n_per_group
from edgemeter.storage.scratch import materialize_as_parquet

_SKETCH_TYPE = pa.struct(
    {"digest": pa.binary(), "size": pa.int64(), "buckets": pa.list_(pa.int64())}
)
_ROUNDING_TOLERANCE = 1e-6
_POSTING_COLUMNS = ("shingle", "node", "root", "size", "reach")
# Maximum candidates per frequent shingle in each pass, before the final exhaustive pass.
_CANDIDATE_LIMITS = (4, 64, 1000)


def near_duplicate_classes(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return each row's `class_id` (the smallest id in its cluster), `class_size` and `kept` flag.

    One row per cluster is kept: the one with the smallest id, nulls last. Duplicate rows all count
    and belong to the same cluster; different texts with the same id are evaluated separately.
    Whitespace and ASCII case are normalized, so null, empty and blank texts form one cluster.
    Texts are compared in full regardless of length. Other columns are ignored. Empty input produces
    empty output.
    """
    decisions = materialize_as_parquet(_compute_dedup_decisions(docs, method))
    cluster_sizes = decisions.groupBy("first").agg(F.sum("rows").alias("class_size"))
    copy_number = F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("repeat")
    return (
        join_lookup(
            decisions,
            materialize_as_parquet(cluster_sizes.filter(F.col("class_size") > 1)),
            "first",
            how="left",
        )
        .select("*", copy_number)
        .select(
            "key.doc_id",
            F.col("first.doc_id").alias("class_id"),
            F.coalesce("class_size", "rows").alias("class_size"),
            (F.col("kept") & (F.col("repeat") == 1)).alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return the rows that `near_duplicate_classes` marks as kept, preserving all columns."""
    return select_kept_rows(docs, _compute_dedup_decisions(docs, method))


@dataclass(frozen=True)
class _IntermediateStore:
    """Materializes intermediates in at most `tasks` partitions, as they are smaller than the input."""

    tasks: int

    def __call__(self, df: DataFrame) -> DataFrame:
        return materialize_as_parquet(df.coalesce(self.tasks))


def _compute_dedup_decisions(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the row count (`rows`), smallest cluster key (`first`) and `kept` flag per `key`."""
    docs = docs.select("doc_id", "text")
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    store = _IntermediateStore(max(docs.rdd.getNumPartitions(), parallelism))
    sketch = apply_elementwise(method.sketch, text_bytes(), _SKETCH_TYPE).alias(
        "sketch"
    )
    sketches = store(
        docs.select(document_key().alias("key"), sketch).select("key", "sketch.*")
    )
    nodes = store(
        sketches.groupBy("digest", "size", "buckets")
        .agg(F.min("key").alias("key"), F.count("*").alias("rows"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    roots = _find_cluster_roots(docs, nodes, method, store)
    clustered_nodes = store(
        nodes.join(broadcast_if_small(roots), "node", "left")
        .filter(F.col("root").isNotNull() | (F.col("rows") > 1))
        .select("digest", "key", F.coalesce("root", "node").alias("root"))
    )
    canonical_keys = clustered_nodes.groupBy("root").agg(F.min("key").alias("first"))
    canonical_by_digest = store(
        join_lookup(clustered_nodes, canonical_keys, "root").select("digest", "first")
    )
    return (
        join_lookup(sketches, canonical_by_digest, "digest", how="left")
        .groupBy("key", F.coalesce("first", "key").alias("first"))
        .agg(F.count("*").alias("rows"))
        .withColumn("kept", F.col("key") == F.col("first"))
    )


def _find_cluster_roots(
    docs: DataFrame, nodes: DataFrame, method: OrderMinHash, store: _IntermediateStore
) -> DataFrame:
    """Return the cluster `root` of every `node` that shares a bucket with another node."""
    memberships = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = store(
        memberships.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    large_bucket = F.when(F.col("count") > 2, F.col("bucket"))
    candidates = store(
        join_lookup(memberships, shared_buckets, "bucket")
        .groupBy("node")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.collect_list(large_bucket).alias("crowded"),
            F.sum("count").alias("company"),
        )
        .join(nodes.select("node", "key", "size"), "node")
    )
    texts = store(
        join_document_results(docs, candidates.select("key", "node"), "suspect")
        .select("suspect.node", text_bytes().alias("text"))
        .distinct()
    )
    links = _filter_similar_pairs(
        _build_hub_pairs(candidates, store), texts, method, store
    )
    singletons = candidates.withColumn("root", F.col("node"))
    clustered_nodes = store(
        _remap_roots(singletons, find_component_roots(links, "node", "other"))
    )
    return _merge_missed_links(clustered_nodes, texts, method, store)


def _merge_missed_links(
    clustered_nodes: DataFrame,
    texts: DataFrame,
    method: OrderMinHash,
    store: _IntermediateStore,
) -> DataFrame:
    """Merge clusters using links missed by the hub comparisons, and return `node` and `root`."""
    roots = clustered_nodes.select("node", "root")
    unresolved_nodes = _find_unresolved_nodes(clustered_nodes, store)
    if unresolved_nodes.isEmpty():
        return roots
    postings = _find_cross_cluster_postings(
        _select_prefix_shingles(unresolved_nodes, texts, method, store), store
    )
    texts = store(
        texts.join(broadcast_if_small(postings.select("node")), "node", "left_semi")
    )

    def find_merges(probes: DataFrame, candidates: DataFrame) -> DataFrame:
        links = _filter_similar_pairs(
            _find_cross_cluster_pairs(probes, candidates, unresolved_nodes),
            texts,
            method,
            store,
        )
        return find_component_roots(links, "root", "other_root")

    for limit in _CANDIDATE_LIMITS:
        frequent_postings = postings.filter(F.col("outsiders") > limit)
        if frequent_postings.isEmpty():
            break
        top_candidates = top_n_per_group(
            frequent_postings, ["shingle"], [F.desc("reach"), F.desc("node")], limit
        )
        merges = find_merges(frequent_postings, store(top_candidates))
        roots = _remap_roots(roots, merges)
        postings = _find_cross_cluster_postings(_remap_roots(postings, merges), store)
    return store(_remap_roots(roots, find_merges(postings, postings)))


def _remap_roots(df: DataFrame, merges: DataFrame) -> DataFrame:
    """Update `root` using the `node` to `root` mapping in `merges`, keeping unmapped roots."""
    root_mapping = merges.select(
        F.col("node").alias("root"), F.col("root").alias("new_root")
    )
    joined = join_lookup(df, root_mapping, "root", how="left")
    return joined.withColumn("root", F.coalesce("new_root", "root")).select(*df.columns)


def _build_hub_pairs(candidates: DataFrame, store: _IntermediateStore) -> DataFrame:
    members = candidates.select("node", "company", F.explode("buckets").alias("bucket"))
    hub = F.max(F.struct("company", "node"))["node"].alias("other")
    return (
        join_lookup(members, store(members.groupBy("bucket").agg(hub)), "bucket")
        .filter(F.col("node") != F.col("other"))
        .select("node", "other")
        .distinct()
    )


def _filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, method: OrderMinHash, store: _IntermediateStore
) -> DataFrame:
    """Return the (`node`, `other`) pairs with similar texts. Only `other` may be a skewed key."""
    other_texts = texts.select(
        F.col("node").alias("other"), F.col("text").alias("other_text")
    )
    text_pair = F.array("text", "other_text")
    is_similar = apply_elementwise(
        lambda pair: method.are_similar(*pair), text_pair, pa.bool_()
    )
    with_text = pairs.join(texts.hint("merge"), "node")
    with_both_texts = join_salted(with_text, other_texts, "other").coalesce(store.tasks)
    return store(
        with_both_texts.select(*pairs.columns, is_similar.alias("similar"))
    ).filter("similar")


def _find_unresolved_nodes(
    clustered_nodes: DataFrame, store: _IntermediateStore
) -> DataFrame:
    """Return the nodes in buckets that have more than two members and span multiple clusters."""
    members = clustered_nodes.select(
        "node", "root", F.explode("crowded").alias("bucket")
    )
    spans_clusters = (F.min("root") != F.max("root")).alias("is_mixed")
    unresolved_buckets = store(
        members.groupBy("bucket").agg(spans_clusters).filter("is_mixed")
    )
    return store(
        clustered_nodes.join(
            join_lookup(members, unresolved_buckets, "bucket"), "node", "left_semi"
        )
    )


def _find_cross_cluster_postings(
    postings: DataFrame, store: _IntermediateStore
) -> DataFrame:
    """Return the postings of shingles shared by multiple clusters.

    `in_largest` flags postings in the shingle's largest cluster, and `outsiders` counts the rest.
    """
    postings = store(postings.select(*_POSTING_COLUMNS))
    cluster_stats = postings.groupBy("shingle", "root").agg(
        F.count("*").alias("members"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    shingle_stats = cluster_stats.groupBy("shingle").agg(
        F.max(F.struct("members", "root"))["root"].alias("largest"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
    )
    return store(
        join_lookup(
            postings, store(shingle_stats.filter(F.col("outsiders") > 0)), "shingle"
        )
        .filter(_within_reach("least_size", "most_reach"))
        .select(
            *_POSTING_COLUMNS,
            "outsiders",
            (F.col("root") == F.col("largest")).alias("in_largest"),
        )
    )


def _find_cross_cluster_pairs(
    probes: DataFrame, candidates: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Pair probes with candidates from other clusters that share a bucket and could be similar.

    With shingles ordered rarest first, the position of the first shared shingle bounds the overlap
    of two texts (Xiao et al., 2008), so a widely quoted passage alone produces no pairs. For each
    shingle, texts in the largest cluster are never joined with each other.
    """
    other_postings = candidates.select(
        "shingle",
        F.col("node").alias("other"),
        *(
            F.col(name).alias(f"other_{name}")
            for name in ("root", "size", "reach", "in_largest")
        ),
    )
    other_rank = F.struct(
        F.col("other_reach").alias("reach"), F.col("other").alias("node")
    )
    buckets = nodes.select("node", "buckets")
    pairs = (
        join_lookup(probes.filter(~F.col("in_largest")), other_postings, "shingle")
        .filter(F.col("other_in_largest") | (F.struct("reach", "node") < other_rank))
        .filter(
            (F.col("root") != F.col("other_root"))
            & _within_reach("other_size", "other_reach")
        )
        .select("node", "other", "root", "other_root")
        .distinct()
        .join(broadcast_if_small(buckets), "node")
    )
    return (
        join_lookup(pairs, buckets.toDF("other", "other_buckets"), "other")
        .filter(F.arrays_overlap("buckets", "other_buckets"))
        .drop("buckets", "other_buckets")
    )


def _within_reach(size_col: str, reach_col: str) -> Column:
    return (F.col(size_col) <= F.col("reach")) & (F.col("size") <= F.col(reach_col))


def _select_prefix_shingles(
    nodes: DataFrame, texts: DataFrame, method: OrderMinHash, store: _IntermediateStore
) -> DataFrame:
    """Select each node's prefix: shingles that could be the rarest it shares with a similar node.

    `reach` is the maximum size of the other node if that shingle is the rarest they share.
    """
    shingles = apply_elementwise(
        method.labelled_shingles, F.col("text"), pa.list_(pa.int64())
    )
    node_sizes = broadcast_if_small(nodes.select("node", "root", "size"))
    occurrences = texts.join(node_sizes, "node").select(
        "node", F.explode(shingles).alias("shingle")
    )
    shared_shingles = store(
        occurrences.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    by_frequency_desc = F.sort_array(
        F.collect_list(F.struct("count", "shingle")), asc=False
    )
    threshold = method.threshold
    size = F.col("size")
    max_overlap = F.col("commoner") + 1
    return (
        join_salted(occurrences, shared_shingles, "shingle")
        .groupBy("node")
        .agg(by_frequency_desc["shingle"].alias("shingles"))
        .join(node_sizes, "node")
        .select(
            "node",
            "root",
            "size",
            F.posexplode("shingles").alias("commoner", "shingle"),
        )
        .filter(max_overlap >= size * threshold - _ROUNDING_TOLERANCE)
        .withColumn(
            "reach",
            F.floor(
                max_overlap * (1 + threshold) / threshold - size + _ROUNDING_TOLERANCE
            ),
        )
        .drop("commoner")
    )
