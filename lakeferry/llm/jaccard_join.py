"""A self-join on the Jaccard similarity of word shingles, reported as clusters and link counts.

1. Merge documents with identical shingle sets into one node, so exact duplicates add no further cost.
2. Prune nodes with too many MinHash values that no other node has. This handles texts that only share common passages.
3. Identify large groups of very similar nodes that provably form cliques, and count their pairs without comparing them.
4. Assign other nodes that share an LSH bucket to tiles of bounded size, and prune the candidate pairs in each tile.
5. Join the shingle sets of the remaining candidate pairs to their tiles, and verify those pairs.

Pairs are only stored as bitmaps within a tile. Each tile emits a link count and one spanning tree edge per node.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    mode,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from lakeferry.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets
from lakeferry.llm.documents import (
    ROW_KEY,
    row_sort_key,
    row_key,
    sanitize_text,
    with_aggregates,
)
from lakeferry.llm.minhash import (
    SIGNATURE_VALUES,
    VALUE_BYTES,
    VALUES_PER_STEP,
    SimilarityConfig,
    count_shared_shingles,
    prune_pairs,
    compute_shingle_sets,
    compute_signatures,
    connected_components,
)
from lakeferry.llm.tasks import map_texts
from lakeferry.operators.graphs import connected_groups
from lakeferry.operators.skew import lookup_join
from lakeferry.workspace import materialize

# A tile compares two blocks of nodes. These are the approximate limits on nodes and shingles per block.
BLOCK_NODES = 400
BLOCK_SHINGLES = 500_000

# Number of members sampled to build a group's centre by majority vote. The choice of centre does not affect the result.
CENTRE_VOTERS = 15


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id``, ``class_size``, ``n_links`` and ``kept``.

    ``n_links`` counts the other rows that meet the similarity threshold. A cluster is a connected component of these
    links. Its smallest ID, nulls last, is the ``class_id`` and identifies the row to keep.

    Words are split on whitespace and lowercased. A text shorter than the shingle size is treated as one shingle, so it
    only matches texts with the same words; null and empty texts match each other. Repeated rows collapse into one
    document with ``n_rows`` above 1, and all count towards ``n_links`` and ``class_size``.
    """
    sketches = materialize(_compute_sketches(docs, similarity))
    nodes = sketches.groupBy("digest").agg(
        count("*").alias("copies"),
        *(F.min(name).alias(name) for name in (ROW_KEY, "n_shingles", "signature")),
    )
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))
    candidates = materialize(_prune_isolated_nodes(nodes, similarity))
    shingle_sets = _compute_shingle_sets(docs, candidates, similarity)
    candidates = materialize(
        candidates.join(_assign_bucket_leaders(candidates, similarity), "node").join(
            shingle_sets, "node"
        )
    )
    cliques = materialize(_find_cliques(candidates, similarity, block_nodes))
    pruned_tiles = _prune(
        _assign_tiles(candidates.join(cliques, "node", "left"), block_nodes), similarity
    )
    return _assign_clusters(
        sketches,
        candidates,
        materialize(
            _verify_candidates(pruned_tiles, candidates, similarity)
        ).unionByName(cliques),
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> list:
        shingles, offsets = compute_shingle_sets(
            batch["text"], similarity.shingle_words
        )
        digests = [
            xxhash.xxh3_128_digest(doc_shingles)
            for doc_shingles in np.split(shingles, offsets[1:-1])
        ]
        return [
            pa.array(digests),
            np.diff(offsets),
            _matrix_to_binary(compute_signatures(shingles, offsets)),
        ]

    output_schema = "digest binary, n_shingles long, signature binary"
    return map_texts(
        docs.select(row_key(docs), sanitize_text()), sketch_batch, output_schema
    )


def _explode_lsh_bands(nodes: DataFrame, band_size: int) -> DataFrame:
    """Return one row per node and ``band`` of ``band_size`` MinHash values, with the ``bucket`` they hash to."""
    band = explode(sequence(lit(0), lit(SIGNATURE_VALUES // band_size - 1)))
    band_values = substring(
        "signature", col("band") * band_size * VALUE_BYTES + 1, band_size * VALUE_BYTES
    )
    return nodes.withColumn("band", band).select(
        "node", "band", xxhash64("band", band_values).alias("bucket")
    )


def _prune_isolated_nodes(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Drop nodes with too many unique MinHash values. Those values never match, so all their pairs would be pruned."""
    singleton_node = when(count("*") == 1, F.min("node")).alias("node")
    unmatched_counts = (
        _explode_lsh_bands(nodes, 1)
        .groupBy("bucket")
        .agg(singleton_node)
        .groupBy("node")
        .count()
    )
    isolated_nodes = unmatched_counts.filter(
        col("count") > SIGNATURE_VALUES - similarity.min_matches(SIGNATURE_VALUES)
    )
    return lookup_join(
        nodes, nodes.select("node").join(isolated_nodes, "node", "left_anti"), ["node"]
    )


def _compute_shingle_sets(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> list:
        shingles, offsets = compute_shingle_sets(
            batch["text"], similarity.shingle_words
        )
        return [pa.ListArray.from_arrays(offsets, shingles.view(np.int64))]

    texts = lookup_join(
        docs.select(row_key(docs), sanitize_text()),
        nodes.select(ROW_KEY, "node"),
        [ROW_KEY],
    )
    return map_texts(
        texts.drop(ROW_KEY), shingle_batch, "shingles array<long>"
    ).dropDuplicates(["node"])


def _assign_bucket_leaders(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each node's LSH bucket in every band. A bucket is identified by its leader, its smallest node ID."""
    buckets = with_aggregates(
        _explode_lsh_bands(nodes, similarity.band_values()),
        "bucket",
        F.min("node").alias("leader"),
    )
    leaders_by_band = sort_array(collect_list(struct("band", "leader")))
    return buckets.groupBy("node").agg(leaders_by_band["leader"].alias("leaders"))


def _find_cliques(
    nodes: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Return the nodes guaranteed to be linked to all others with the same ``root``, with their number of ``links``.

    Nodes are grouped by their smallest leader (``crowd``), and only groups larger than a block are considered. Jaccard
    distance satisfies the triangle inequality, so nodes within half the maximum distance of the group's centre are
    within the maximum distance of each other.
    """
    nodes = nodes.select(
        "node", "copies", "shingles", array_min("leaders").alias("crowd")
    )
    members = lookup_join(
        nodes,
        nodes.groupBy("crowd").count().filter(col("count") > block_nodes),
        ["crowd"],
    )
    sample_rank = row_number().over(
        Window.partitionBy("crowd").orderBy(xxhash64("node"))
    )
    sample = members.withColumn("turn", sample_rank).filter(
        col("turn") <= CENTRE_VOTERS
    )
    shingle_counts = (
        sample.select("crowd", explode("shingles").alias("shingle"))
        .groupBy("crowd", "shingle")
        .count()
    )
    majority_shingles = shingle_counts.filter(2 * col("count") > CENTRE_VOTERS)
    members = lookup_join(
        members,
        majority_shingles.groupBy("crowd").agg(collect_list("shingle").alias("centre")),
        ["crowd"],
    )

    intersection_size = size(array_intersect("shingles", "centre")).cast("long")
    union_size = size("shingles") + size("centre") - intersection_size
    intersection_at_double_distance = union_size - 2 * (union_size - intersection_size)
    clique_members = materialize(
        members.filter(
            similarity.is_reached(intersection_at_double_distance, union_size)
        ).select("node", "copies", "crowd")
    )
    cliques = with_aggregates(
        clique_members,
        "crowd",
        F.min("node").alias("root"),
        F.sum("copies").alias("rows"),
    )
    return cliques.select("node", (col("rows") - col("copies")).alias("links"), "root")


def _assign_tiles(nodes: DataFrame, block_nodes: int) -> DataFrame:
    """Assign each node to every ``tile`` in which it may have a match.

    Near duplicates share a leader in most bands, so they are grouped once per leader instead of once per band. Each
    leader's nodes are partitioned into blocks, and a tile is a pair of blocks. Members of the largest clique get
    separate blocks, which only need to be compared with blocks outside that clique.
    """

    def count_blocks(is_member: Column) -> Column:
        n_members = count_if(is_member)
        blocks_for_shingles = least(
            F.sum(when(is_member, col("n_shingles"))) / BLOCK_SHINGLES, n_members
        )
        return ceil(greatest(n_members / block_nodes, blocks_for_shingles))

    leader = explode(array_distinct("leaders")).alias("leader")
    members = materialize(
        nodes.select("node", "root", "n_shingles", "leaders", "signature")
    ).select("*", leader)
    largest_cliques = (
        members.dropna(subset="root")
        .groupBy("leader")
        .agg(mode("root").alias("largest"))
    )
    members = lookup_join(members, largest_cliques, ["leader"], "left")
    in_clique = expr("(root = largest) IS TRUE")
    size_aggs = (
        count("*").alias("followers"),
        count_blocks(~in_clique).alias("outer"),
        count_blocks(in_clique).alias("inner"),
    )

    n_other_blocks = col("outer")
    n_clique_blocks = col("inner")
    node_hash = xxhash64("node")
    tile = struct(
        "leader",
        least("block", "other").alias("low"),
        greatest("block", "other").alias("high"),
    )
    return (
        with_aggregates(members, "leader", *size_aggs)
        .filter((col("followers") > 1) & (n_other_blocks > 0))
        .withColumn(
            "block",
            when(
                in_clique, n_other_blocks + pmod(node_hash, n_clique_blocks)
            ).otherwise(pmod(node_hash, n_other_blocks)),
        )
        .withColumn(
            "other",
            explode(
                sequence(
                    lit(0),
                    when(in_clique, n_other_blocks).otherwise(
                        n_other_blocks + n_clique_blocks
                    )
                    - 1,
                )
            ),
        )
        .select(
            tile.alias("tile"),
            "node",
            coalesce("root", "node").alias("root"),
            "block",
            "leaders",
            "signature",
        )
    )


def _prune(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Prune each tile's candidate pairs and return the remaining nodes, with ``partners`` as a bitmap over them."""
    steps = range(VALUES_PER_STEP, SIGNATURE_VALUES + 1, VALUES_PER_STEP)
    min_matches = [similarity.min_matches(n_compared) for n_compared in steps]

    def prune_tile(tile: pa.Table) -> pa.Table:
        tile = tile.take(np.argsort(tile["node"].to_numpy()))
        pairs = prune_pairs(
            _binary_to_matrix(tile["signature"], np.uint32),
            _get_tile_candidate_pairs(tile),
            min_matches,
        )
        node_indices, pairs = np.unique(pairs, return_inverse=True)
        adjacency = np.zeros((len(node_indices), len(node_indices)), bool)
        adjacency[*pairs.reshape(-1, 2).T] = True
        bitmaps = _matrix_to_binary(np.packbits(adjacency, axis=1))
        return (
            tile.select(["tile", "node"])
            .take(node_indices)
            .append_column("partners", bitmaps)
        )

    return tiles.groupBy("tile").applyInArrow(
        prune_tile, tiles.select("tile", "node").schema.add("partners", "binary")
    )


def _get_tile_candidate_pairs(tile: pa.Table) -> np.ndarray:
    """Return the candidate pairs assigned to this tile.

    Each pair outside a clique belongs to exactly one tile: that of its two blocks, under the leader of its first
    matching band.
    """
    leader, low_block, high_block = tile["tile"][0].as_py().values()
    leaders = (
        tile["leaders"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    blocks = tile["block"].to_numpy()
    roots = tile["root"].to_numpy()
    pairs = np.argwhere(
        np.triu((low_block == high_block) | (blocks[:, None] != blocks))
        & (roots[:, None] != roots)
    )
    left, right = pairs.T
    first_band = (leaders[:, None] == leaders).argmax(axis=2)[left, right]
    return pairs[
        (leaders[left, first_band] == leader) & (leaders[right, first_band] == leader)
    ]


def _verify_candidates(
    pruned_tiles: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidate pairs using exact Jaccard similarity.

    Return one row per tile and linked node, with its number of linked rows and its spanning tree's ``root`` in that tile.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.take(np.argsort(tile["node"].to_numpy()))
        shingle_sets = tile["shingles"].combine_chunks()
        shingles = shingle_sets.flatten().to_numpy()
        offsets = lengths_to_offsets(shingle_sets.value_lengths().to_numpy())
        intersection_sizes = count_shared_shingles(shingles, offsets)
        union_sizes = (
            np.add.outer(np.diff(offsets), np.diff(offsets)) - intersection_sizes
        )
        candidate_mask = np.unpackbits(
            _binary_to_matrix(tile["partners"], np.uint8), axis=1, count=len(tile)
        ).astype(bool)
        adjacency = (candidate_mask | candidate_mask.T) & similarity.is_reached(
            intersection_sizes, union_sizes
        )
        result = {
            "node": tile["node"],
            "links": adjacency @ tile["copies"].to_numpy(),
            "root": tile["node"].take(connected_components(adjacency)),
        }
        return pa.table(result).filter(adjacency.any(axis=1))

    tiles = pruned_tiles.join(
        nodes.select("node", "copies", "shingles"), "node"
    ).groupBy("tile")
    return tiles.applyInArrow(verify_tile, "node long, links long, root long")


def _assign_clusters(
    sketches: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    linked_nodes = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(connected_groups(links.select("node", "root")), "node")
        .join(nodes.select("node", "digest", "copies"), "node")
    )
    docs = sketches.groupBy(ROW_KEY, "digest").agg(count("*").alias("n_rows"))
    docs = lookup_join(docs, linked_nodes, ["digest"], "left", weigh=sketches)
    docs = materialize(
        docs.withColumn("class", coalesce(col("group").cast("string"), F.hex("digest")))
    )
    canonical_key = F.min(row_sort_key())[ROW_KEY].alias("first")
    n_copies = coalesce("copies", "class_size")
    return with_aggregates(
        docs, "class", canonical_key, F.sum("n_rows").alias("class_size")
    ).select(
        f"{ROW_KEY}.doc_id",
        col("first.doc_id").alias("class_id"),
        "class_size",
        (n_copies - 1 + coalesce("links", lit(0))).alias("n_links"),
        (col(ROW_KEY) == col("first")).alias("kept"),
        "n_rows",
        ROW_KEY,
    )


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _binary_to_matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return flatten_bytes(column.combine_chunks())[0].view(kind).reshape(len(column), -1)
