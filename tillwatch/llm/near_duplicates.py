"""Jaccard self-join on word shingles using a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

1. Exact duplicates are collapsed, and each distinct text gets one path of MinHash labels per tree.
2. The sorted paths of a tree form a trie whose nodes are runs with a common prefix. The prefix a
   text must match is shortened until the forest reaches the target recall, and then further while
   the text's node stays sparse. The text with the lowest ``text_no`` is the node's *leader*.
3. Texts that share a leader in any tree form a *cell*, so each text is shuffled once per distinct
   leader rather than once per tree. Large cells are split into blocks, and each pair of blocks is
   a *tile* of bounded size.
4. Texts in oversized nodes are first compared with their most central text, the *hub*. Those close
   to it form a *core*. The triangle inequality guarantees that all pairs within a core are linked,
   so tiles skip those pairs.
5. Shared boilerplate also produces oversized nodes. Texts with too many unique shingles to match
   anything in those nodes are pruned from them before tiling.
6. Each tile verifies its candidates on their full shingle sets and returns one row per text: a link
   count and an edge that preserves connectivity. Pairs are never emitted.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from tillwatch.functions.arrays import indices
from tillwatch.llm.documents import (
    document_key,
    filter_documents_by_keys,
    text_or_empty,
)
from tillwatch.llm.kernels.shingles import (
    LABEL_BYTES,
    shingle_sets,
    minhash_signatures,
    jaccard_similarities,
    verify_tile,
)
from tillwatch.llm.skew import with_group_aggregates
from tillwatch.operators.graph import connected_components
from tillwatch.operators.lookups import Lookup, join_lookups
from tillwatch.operators.reshaping import union_all
from tillwatch.session import run_concurrently
from tillwatch.sources.workspace import checkpoint, checkpoint_with_metrics


@dataclass(frozen=True)
class LshForest:
    """Similarity and search parameters for the LSH forest.

    A pair exactly at ``threshold`` is found with probability at least ``target_recall``. Nodes with
    up to ``sparse_node_texts`` texts may match on prefixes up to ``extra_levels`` labels shorter.
    ``block_texts`` and ``block_bytes`` control task size and never affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    target_recall: float = 0.9999
    trees: int = 32
    max_depth: int = 16
    extra_levels: int = 2
    sparse_node_texts: int = 8
    block_texts: int = 512
    block_bytes: int = 4 * 1024**2

    def recall(self, depth: int) -> float:
        """Return the probability that a pair at the threshold collides at ``depth`` in any tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    @property
    def depths(self) -> range:
        """The prefix lengths in use. The last is the longest that reaches the target recall."""
        for depth in range(self.max_depth, 0, -1):
            if self.recall(depth) >= self.target_recall:
                return range(max(depth - self.extra_levels, 1), depth + 1)
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {self.target_recall}"
        )


def jaccard_join(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns ``doc_key``, ``doc_id``, ``class_id``, ``class_size``, ``n_links`` and ``kept``.

    Two documents are linked if the Jaccard similarity of their shingle sets meets the threshold.
    ``n_links`` counts the other documents linked to this one, including exact duplicates. Clusters
    are the connected components of these links. ``class_id`` is the lowest ID in the cluster (nulls
    first), and that document is marked as ``kept``.

    Words are split on ASCII whitespace. A text with too few words is a single shingle, so null,
    empty and blank texts all match. Duplicate rows count as one document and produce one row. Texts
    are never truncated. Other columns are dropped, and empty input produces empty output.
    """
    return _cluster_documents(docs, forest, core_similarity=(1 + forest.threshold) / 2)


def drop_near_duplicates(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Return the row that ``jaccard_join`` keeps for each cluster, with all its columns.

    Link counts are not needed here, so every text linked to a hub is added to its core.
    """
    clustered = _cluster_documents(docs, forest, core_similarity=forest.threshold)
    return filter_documents_by_keys(docs, clustered.filter("kept"))


def _cluster_documents(
    docs: DataFrame, forest: LshForest, core_similarity: float
) -> DataFrame:
    doc_digests = checkpoint(docs.select(document_key(), _digest()).distinct())
    texts = _distinct_texts(docs, doc_digests, forest)
    candidates, metrics = checkpoint_with_metrics(
        _find_candidates(docs, texts, forest), crowded="count_if(crowding > 0)"
    )
    links = []
    hubs = None
    pruned_candidates = candidates
    if metrics["crowded"]:
        hubs, pruned_candidates = run_concurrently(
            docs.sparkSession,
            lambda: _assign_core_hubs(candidates, forest, core_similarity),
            lambda: _prune_candidates(candidates, forest),
        )
        cores = with_group_aggregates(hubs, ["hub"], core_copies=F.sum("copies"))
        links.append(
            cores.selectExpr(
                "text_no", "core_copies - copies AS linked", "hub AS anchor"
            )
        )
    links.append(
        _verified_links(
            candidates, _assign_cell_blocks(pruned_candidates, hubs, forest), forest
        )
    )
    clusters = _build_clusters(texts, checkpoint(union_all(links)))
    canonical_key = coalesce("first", "doc_key")
    return join_lookups(doc_digests.select("doc_key.*", "*"), clusters).select(
        "doc_key",
        "doc_id",
        canonical_key["doc_id"].alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        coalesce("n_links", lit(0)).alias("n_links"),
        (canonical_key == col("doc_key")).alias("kept"),
    )


def _digest() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def _distinct_texts(
    docs: DataFrame, doc_digests: DataFrame, forest: LshForest
) -> DataFrame:
    """Deduplicate texts by digest and compute their MinHash signatures.

    Returns ``text_no``, ``digest``, the lowest ``doc_key``, ``copies`` and ``signature``.
    """
    shingle_words = forest.shingle_words
    num_labels = forest.trees * forest.depths[-1]

    @arrow_udf("binary")
    def minhash_udf(texts: pa.Array) -> pa.Array:
        return minhash_signatures(texts, shingle_words, num_labels)

    signatures = docs.select(_digest(), minhash_udf(text_or_empty()).alias("signature"))
    digest_counts = doc_digests.groupBy("digest").agg(
        F.min("doc_key").alias("doc_key"), count("*").alias("copies")
    )
    texts = signatures.dropDuplicates(["digest"]).join(digest_counts, "digest")
    return checkpoint(texts.withColumn("text_no", monotonically_increasing_id()))


def _match_lsh_nodes(texts: DataFrame, forest: LshForest) -> DataFrame:
    """Return the node ``leader`` for each ``text_no`` and ``tree``, excluding singleton nodes.

    Each text uses the shortest prefix whose node is sparse. Prefixes are searched shortest first,
    because a singleton remains a singleton at every longer prefix, and most texts are singletons.
    """
    path_bytes = forest.depths[-1] * LABEL_BYTES
    texts_by_tree = texts.withColumn("tree", explode(indices(lit(forest.trees))))
    path = substring("signature", col("tree") * path_bytes + 1, path_bytes)
    paths = texts_by_tree.withColumn("path", path)
    matches = []
    for depth in forest.depths:
        prefix = substring("path", 1, depth * LABEL_BYTES).alias("prefix")
        nodes = with_group_aggregates(
            paths.select("text_no", "tree", "path", prefix),
            ["prefix", "tree"],
            leader=F.min("text_no"),
            node_texts=count("*"),
        )
        shared_nodes = checkpoint(nodes.filter("node_texts > 1"))
        is_final = (col("node_texts") <= forest.sparse_node_texts) | (
            depth == forest.depths[-1]
        )
        matches.append(
            shared_nodes.filter(is_final).select(
                "text_no", "tree", "leader", "node_texts"
            )
        )
        paths = shared_nodes.filter(~is_final)
    return union_all(matches)


def _find_candidates(docs: DataFrame, texts: DataFrame, forest: LshForest) -> DataFrame:
    """Return texts that share a node, with ``text``, ``text_bytes`` and per-tree ``leaders``.

    A node is oversized if it has more texts than fit in a block. ``crowds`` holds the leaders of
    the text's oversized nodes, and ``circles`` the leaders of its other nodes. ``crowding`` is the
    total size of its oversized nodes, which is highest for the most central texts.
    """
    is_oversized = col("node_texts") > forest.block_texts
    matches = (
        _match_lsh_nodes(texts, forest)
        .groupBy("text_no")
        .agg(
            map_from_entries(collect_list(struct("tree", "leader"))).alias("by_tree"),
            collect_set(when(~is_oversized, col("leader"))).alias("circles"),
            collect_set(when(is_oversized, col("leader"))).alias("crowds"),
            F.sum(when(is_oversized, col("node_texts")).otherwise(0)).alias("crowding"),
        )
    )
    leaders = transform(
        indices(lit(forest.trees)),
        lambda tree: coalesce(col("by_tree")[tree], "text_no"),
    )
    doc_texts = docs.select(
        document_key(), text_or_empty().alias("text")
    ).dropDuplicates(["doc_key"])
    joined = matches.join(texts.drop("digest", "signature"), "text_no").join(
        doc_texts, "doc_key"
    )
    candidates = joined.withColumns(
        {"leaders": leaders, "text_bytes": octet_length("text")}
    )
    return candidates.drop("by_tree", "doc_key")


def _prune_candidates(candidates: DataFrame, forest: LshForest) -> DataFrame:
    """Remove texts from oversized nodes when they cannot meet the similarity threshold there.

    Returns ``text_no``, ``text_bytes``, ``circles`` and the remaining ``crowds``.

    Among texts in oversized nodes, a text's similarity to any other is at most the fraction of its
    shingles that are not unique to it. Pruning on this upper bound therefore never loses a link.
    """
    shingle_words = forest.shingle_words

    @arrow_udf("array<bigint>")
    def shingles_udf(texts: pa.Array) -> pa.Array:
        return shingle_sets(texts, shingle_words)

    shingled = candidates.filter("crowding > 0").select(
        "text_no", shingles_udf("text").alias("shingles")
    )
    # A plain explode would add a filter for empty arrays, evaluating the UDF twice per text.
    shingle = explode_outer("shingles").alias("shingle")
    exploded = shingled.withColumn("size", size("shingles")).select(
        "text_no", "size", shingle
    )
    shingle_counts = exploded.groupBy("shingle").agg(
        count("*").alias("holders"),
        *(F.max(name).alias(name) for name in ("text_no", "size")),
    )
    unique_counts = (
        shingle_counts.filter("holders = 1")
        .groupBy("text_no", "size")
        .agg(count("*").alias("own"))
    )
    upper_bounds = unique_counts.selectExpr("text_no", "(size - own) / size AS at_most")
    oversized_nodes = when(col("at_most") < forest.threshold, array()).otherwise(
        col("crowds")
    )
    joined = candidates.join(upper_bounds, "text_no", "left")
    return checkpoint(
        joined.select(
            "text_no", "text_bytes", "circles", oversized_nodes.alias("crowds")
        )
    )


def _assign_core_hubs(
    candidates: DataFrame, forest: LshForest, core_similarity: float
) -> DataFrame:
    """Return ``text_no``, ``copies``, ``hub`` and the hub's ``crowding`` for each core member."""
    shingle_words = forest.shingle_words

    @arrow_udf("double")
    def jaccard_udf(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        return jaccard_similarities(texts, other_texts, shingle_words)

    hub_rank = struct("crowding", col("text_no").alias("hub")).alias("standing")
    node_members = candidates.select(
        "text_no", hub_rank, explode("crowds").alias("crowd")
    )
    hub_candidates = with_group_aggregates(
        node_members, ["crowd"], best=F.max("standing")
    ).groupBy("text_no")
    best_hubs = hub_candidates.agg(F.max("best").alias("best")).select(
        "text_no", "best.*"
    )
    member_texts = candidates.filter("crowding > 0").select("text_no", "copies", "text")
    hub_texts = member_texts.selectExpr("text_no AS hub", "text AS hub_text").join(
        best_hubs.select("hub").distinct(), "hub"
    )
    pairs = join_lookups(
        member_texts.join(best_hubs, "text_no"), Lookup.of(hub_texts, ["hub"])
    )
    core_members = pairs.filter(jaccard_udf("text", "hub_text") >= core_similarity)
    return checkpoint(core_members.drop("text", "hub_text"))


def _assign_cell_blocks(
    pruned_candidates: DataFrame, hubs: DataFrame | None, forest: LshForest
) -> DataFrame:
    """Assign a ``hub`` and ``block`` to each text in each ``cell``.

    ``meet`` is the number of blocks the text is compared with. The core of the cell's most central
    hub fills the last blocks and is compared only with the blocks before them. A text outside any
    core gets a unique negative hub ID.
    """
    block_fraction = greatest(
        col("text_bytes") / forest.block_bytes, lit(1 / forest.block_texts)
    )
    load = least(block_fraction, lit(1.0)).cast("decimal(9,8)").alias("load")
    cells = array_union("circles", "crowds")
    members = pruned_candidates.select("text_no", load, explode(cells).alias("cell"))
    fallback_hub = -1 - col("text_no")
    if hubs is None:
        members = members.withColumns({"hub": fallback_hub, "in_core": lit(False)})
    else:
        with_hubs = checkpoint(members.join(hubs, "text_no", "left"))
        members = with_group_aggregates(
            with_hubs, ["cell"], central=F.max(struct("crowding", "hub"))
        )
        hub = coalesce("hub", fallback_hub)
        members = members.withColumns(
            {"hub": hub, "in_core": hub.eqNullSafe(col("central.hub"))}
        )
    with_loads = with_group_aggregates(
        checkpoint(members),
        ["cell"],
        outer=expr("sum(if(in_core, 0, load))"),
        inner=expr("sum(if(in_core, load, 0))"),
    )
    non_core_blocks, core_blocks = (
        ceil(name).cast("int") for name in ("outer", "inner")
    )
    in_core = col("in_core")
    id_hash = F.hash("text_no")
    block = when(in_core, non_core_blocks + pmod(id_hash, core_blocks)).otherwise(
        pmod(id_hash, non_core_blocks)
    )
    blocks_to_compare = when(in_core, non_core_blocks).otherwise(
        non_core_blocks + core_blocks
    )
    return with_loads.select(
        "text_no", "cell", "hub", block.alias("block"), blocks_to_compare.alias("meet")
    )


def _verified_links(
    candidates: DataFrame, places: DataFrame, forest: LshForest
) -> DataFrame:
    """Verify candidate pairs tile by tile, using the block assignments in ``places``.

    Returns one row per tile and linked text: ``text_no``, the number of documents ``linked`` to it,
    and an ``anchor`` text that preserves connectivity.
    """
    shingle_words = forest.shingle_words
    threshold = forest.threshold

    def verify(tile: pa.Table) -> pa.Table:
        return verify_tile(tile, shingle_words, threshold)

    assigned = places.filter("meet > 0").join(candidates, "text_no")
    tiled = assigned.withColumn("other", explode(indices(col("meet")))).selectExpr(
        "cell",
        "least(block, other) AS low_block",
        "greatest(block, other) AS high_block",
        *("block", "text_no", "hub", "copies", "leaders", "text"),
    )
    tiles = tiled.groupBy("cell", "low_block", "high_block")
    return tiles.applyInArrow(verify, "text_no bigint, linked bigint, anchor bigint")


def _build_clusters(texts: DataFrame, links: DataFrame) -> Lookup:
    """Build a ``digest`` lookup of cluster and link count for exact and near duplicates."""
    components = connected_components(
        links.selectExpr("text_no AS src", "anchor AS dst")
    )
    link_counts = links.groupBy("text_no").agg(F.sum("linked").alias("linked"))
    linked_texts = link_counts.join(
        components.renamed({"node": "text_no"}).table, "text_no"
    )
    text_components = texts.join(linked_texts, "text_no", "left").selectExpr(
        "text_no",
        "digest",
        "doc_key",
        "copies",
        "coalesce(component, text_no) AS component",
        "copies - 1 + coalesce(linked, 0) AS n_links",
    )
    clustered = with_group_aggregates(
        checkpoint(text_components.filter("n_links > 0")),
        ["component"],
        first=F.min("doc_key"),
        class_size=F.sum("copies"),
    )
    return Lookup.of(
        clustered.select("digest", "first", "class_size", "n_links"), ["digest"]
    )
