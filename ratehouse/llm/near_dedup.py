"""Near-duplicate document detection using b-bit MinHash and locality-sensitive hashing (LSH).

1. Compute a signature for every document and deduplicate identical shingle sets.
2. Treat documents that share an LSH band as candidates. Estimate their similarity from the packed
   signatures and cluster the likely matches.
3. Reread only the clustered documents and verify each cluster's edges on the full shingle sets.

Steps 2 and 3 never materialise candidate pairs or depend on a whole bucket or cluster fitting in
one task. Boilerplate shared by many documents skews a few buckets with texts that are not
duplicates. Texts that provably match no other text in these oversized buckets are pruned from them
before any comparison.
"""

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.llm.batches import add_columns
from ratehouse.llm.columns import sanitize_text
from ratehouse.llm.group_links import build_spanning_edges
from ratehouse.llm.minhash import MinHasher, MinHashSettings
from ratehouse.llm.selection import exclude_doc_ids
from ratehouse.operators.components import component_roots
from ratehouse.operators.joins import broadcast_if_small, null_safe_join
from ratehouse.session import pin

# When sizing blocks, this many shingles count as one additional member.
_SHINGLES_PER_MEMBER = 4096


def group_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    block_size: int = 512,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Words are split on ASCII whitespace, with A-Z lowercased; a text shorter than the shingle size
    forms one shingle. ``component_id`` is the component's minimum id, and that document is kept.
    Null or blank texts match nothing. Rows with the same id belong to the same component. A row
    with a null id matches nothing, has a null component and is kept.
    ``block_size`` limits how many documents a task compares at once and does not affect the result.
    """
    hasher = MinHasher(settings)
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").cast("binary").alias("text")
    )
    signatures = pin(_compute_signatures(texts, hasher))
    eligible = signatures.filter((F.col("n_shingles") > 0) & F.col("node").isNotNull())
    grouped_by_set = eligible.groupBy("set_digest", "n_shingles", "payload", "bands")
    distinct_sets = pin(grouped_by_set.agg(F.min("node").alias("node")))
    members = _filter_shared_buckets(
        distinct_sets.select("node", F.explode("bands").alias("group"))
    )
    members = _prune_oversized_buckets(members, texts, eligible, hasher, block_size)
    candidates = pin(_with_buckets(distinct_sets, members, block_size))
    candidate_edges = build_spanning_edges(
        candidates.select("*", F.inline("buckets")), hasher.plausible_matches
    )
    clusters = pin(
        _compute_cluster_sizes(candidates, component_roots(candidate_edges), block_size)
    )
    verified_edges = build_spanning_edges(
        pin(_with_shingle_sets(texts, clusters, hasher)), hasher.confirmed_matches
    )

    canonical_ids = distinct_sets.select("set_digest", F.col("node").alias("parent"))
    exact_edges = null_safe_join(eligible, canonical_ids, ["set_digest"]).select(
        "node", "parent"
    )
    roots = component_roots(verified_edges.unionByName(exact_edges))
    return null_safe_join(
        signatures.select("node", "n_shingles"), roots, ["node"]
    ).select(
        F.col("node").alias("doc_id"),
        "n_shingles",
        F.coalesce("root", "node").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the rows of ``docs`` that ``group_near_duplicates`` marks as kept, unchanged."""
    return exclude_doc_ids(
        docs, group_near_duplicates(docs, settings).filter(~F.col("kept"))
    )


def _compute_signatures(texts: DataFrame, hasher: MinHasher) -> DataFrame:
    def compute_signature(text: bytes) -> tuple:
        shingles = hasher.shingles(text)
        minima = hasher.minima(shingles)
        digest = hashlib.sha256(shingles).digest()[:16]
        return len(shingles), digest, hasher.pack(minima), hasher.band_keys(minima)

    schema = "n_shingles long, set_digest binary, payload binary, bands array<long>"
    signatures = add_columns(texts, ["text"], compute_signature, schema)
    return signatures.drop("text").withColumnRenamed("doc_id", "node")


def _filter_shared_buckets(members: DataFrame) -> DataFrame:
    """Drop (``node``, ``group``) rows in singleton buckets and add the bucket size as ``count``."""
    sizes = pin(members.groupBy("group").count().filter(F.col("count") > 1))
    return null_safe_join(
        members, broadcast_if_small(sizes, sizes.count()), ["group"], "inner"
    )


def _prune_oversized_buckets(
    members: DataFrame,
    texts: DataFrame,
    signatures: DataFrame,
    hasher: MinHasher,
    block_size: int,
) -> DataFrame:
    """Drop members of buckets larger than ``block_size`` that cannot match within their bucket.

    A shingle is exclusive to a text if no other text in an oversized bucket contains it, so it
    counts towards every union and no intersection. The union with any other member is therefore at
    least the text's size plus the bucket's minimum exclusive count, and at least the text's
    exclusive count plus the bucket's minimum size. A text whose shared shingles are less than
    ``percent`` of this lower bound has no match in the bucket. It remains in its smaller buckets.
    """
    is_oversized = F.col("count") > block_size
    oversized = pin(members.filter(is_oversized).drop("count"))
    nodes = oversized.select("node").distinct()
    n_nodes = nodes.count()
    if not n_nodes:
        return members
    node_texts = texts.withColumnRenamed("doc_id", "node")
    exclusive_counts = _count_exclusive_shingles(
        node_texts.join(broadcast_if_small(nodes, n_nodes), "node"), hasher
    )
    # Using both sum and min keeps the bounds valid when an id has multiple texts.
    grouped_by_node = signatures.join(
        broadcast_if_small(nodes, n_nodes), "node"
    ).groupBy("node")
    bounds = (
        grouped_by_node.agg(
            F.sum("n_shingles").alias("total"), F.min("n_shingles").alias("size")
        )
        .join(exclusive_counts, "node", "left")
        .select(
            "node", "size", (F.col("total") - F.zeroifnull("n_own")).alias("shared")
        )
        .withColumn("own", F.greatest(F.col("size") - F.col("shared"), F.lit(0)))
    )

    def can_match(min_union: Column) -> Column:
        return 100 * F.col("shared") >= hasher.settings.percent * min_union

    candidates = pin(oversized.join(bounds.filter(can_match(F.col("size"))), "node"))
    bucket_stats = candidates.groupBy("group").agg(
        F.min("size").alias("least_size"), F.min("own").alias("least_own")
    )
    min_union = F.greatest(
        F.col("size") + F.col("least_own"), F.col("own") + F.col("least_size")
    )
    retained = (
        null_safe_join(candidates, bucket_stats, ["group"])
        .filter(can_match(min_union))
        .select(oversized.columns)
    )
    return members.filter(~is_oversized).unionByName(
        _filter_shared_buckets(pin(retained))
    )


def _count_exclusive_shingles(texts: DataFrame, hasher: MinHasher) -> DataFrame:
    """Count the shingles exclusive to each ``node`` as ``n_own``, omitting nodes with none."""
    shingle_sets = add_columns(
        texts,
        ["text"],
        lambda text: (hasher.shingles(text).view(np.int64),),
        "set array<long>",
    )
    return (
        shingle_sets.select("node", F.explode("set").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("first"), F.max("node").alias("last"))
        .filter(F.col("first") == F.col("last"))
        .groupBy(F.col("first").alias("node"))
        .agg(F.count("*").alias("n_own"))
    )


def _with_buckets(
    signatures: DataFrame, members: DataFrame, block_size: int
) -> DataFrame:
    """Return the documents that share an LSH band with another, with their shared ``buckets``.

    ``centrality`` is the total size of those buckets: the higher it is, the more central the
    document is among its near-duplicates.
    """
    bucket = F.struct(
        "group", F.ceil(F.col("count") / block_size).cast("int").alias("blocks")
    )
    node_buckets = members.groupBy("node").agg(
        F.collect_set(bucket).alias("buckets"), F.sum("count").alias("centrality")
    )
    return signatures.select("node", "n_shingles", "payload").join(node_buckets, "node")


def _compute_cluster_sizes(
    candidates: DataFrame, roots: DataFrame, block_size: int
) -> DataFrame:
    """Return each clustered ``node`` with its ``centrality``, ``group`` and the group's ``blocks``."""
    clustered = roots.select(
        F.col("root").alias("group"), F.explode(F.array("node", "root")).alias("node")
    )
    node_stats = candidates.groupBy("node", "centrality").agg(
        F.sum(1 + F.col("n_shingles") / _SHINGLES_PER_MEMBER).alias("room")
    )
    members = clustered.distinct().join(node_stats, "node")
    n_blocks = F.ceil(F.sum("room") / block_size).cast("int").alias("blocks")
    return null_safe_join(
        members, members.groupBy("group").agg(n_blocks), ["group"]
    ).drop("room")


def _with_shingle_sets(
    texts: DataFrame, clusters: DataFrame, hasher: MinHasher
) -> DataFrame:
    def build_payload(text: bytes) -> tuple[bytes]:
        shingles = hasher.shingles(text)
        return (hasher.pack(hasher.minima(shingles)) + shingles.tobytes(),)

    node_texts = texts.withColumnRenamed("doc_id", "node")
    members = node_texts.join(broadcast_if_small(clusters, clusters.count()), "node")
    with_sets = add_columns(members, ["text"], build_payload, "payload binary").drop(
        "text"
    )
    return with_sets.filter(F.length("payload") > hasher.signature_bytes)
