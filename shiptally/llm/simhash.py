"""Near-duplicate detection using SimHash fingerprints and BK-tree search.

Fingerprints are deduplicated first, so any number of exact copies costs a single row. The distinct
fingerprints are sharded so that every pair within the radius shares a shard, and each shard is
indexed in a BK-tree of bounded size. The trees are broadcast to the tasks holding the probes, or
joined by shard key if they are too large to broadcast. The search has no false negatives.

Null text is treated as empty. Text without words has fingerprint zero and is matched normally. A
bit set in exactly half of the shingles resolves to 0. Duplicate rows get the same result. Rows with
a null `doc_id` have no component and create no edges. Extra columns are ignored, and preserved by
`drop_near_duplicates`. Empty input produces empty output. Long texts are not truncated.
"""

from itertools import combinations, islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from shiptally.llm.bktree import BKTree
from shiptally.llm.corpus import document_join_key
from shiptally.llm.workers import map_batches, map_texts
from shiptally.operators.components import (
    LINK_SCHEMA,
    connected_components,
    spanning_stars,
)
from shiptally.operators.frames import prepare_for_skew_join, union_all
from shiptally.operators.sieve import MAX_WORDS, split_by_bloom_filter
from shiptally.sources.scratch import discard, materialize, materialize_measuring

SEED = 42
HASH_BATCH_SIZE = 60_000
MAX_TREE_SIZE = 1024
# A node takes about 100 bytes even in the smallest trees, which caps the broadcast at about 25 MB.
MAX_BROADCAST_NODES = 250_000


def find_simhash_components(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 2,
    tree_size: int = MAX_TREE_SIZE,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return `doc_id`, `identity`, `fingerprint` (a long) and `component_id` for each row.

    Fingerprints are connected if their Hamming distance is at most `radius`. `component_id` is the
    smallest `doc_id` in the connected component. `tree_size` and `max_broadcast_nodes` only affect
    performance.
    """

    def compute_fingerprints(texts):
        return [[fingerprint(text, shingle_words) for text in texts]]

    keyed_docs = docs.select(
        "doc_id", document_join_key("text").alias("identity"), "text"
    )
    fingerprinted = materialize(
        map_texts(keyed_docs, compute_fingerprints, "fingerprint long")
    )
    distinct_fingerprints = materialize(
        fingerprinted.filter("doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").cast("long").alias("node"))
    )
    roots = find_fingerprint_roots(
        distinct_fingerprints, radius, tree_size, max_broadcast_nodes
    )
    components = distinct_fingerprints.join(roots, "node", "left").selectExpr(
        "fingerprint", "coalesce(root, node) AS root"
    )
    return fingerprinted.join(components, "fingerprint", "left").selectExpr(
        "doc_id",
        "identity",
        "fingerprint",
        "IF(doc_id IS NULL, NULL, root) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 2,
    sieve_words: int = MAX_WORDS,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each component, preserving all columns.

    Rows with a null `doc_id` are deduplicated by text. Most rows are filtered without shuffling
    their text; only duplicate rows and those left unresolved by two Bloom filters of size
    `sieve_words` are shuffled.
    """
    components = find_simhash_components(
        docs, shingle_words=shingle_words, radius=radius
    )
    is_canonical = expr("doc_id <=> component_id").alias("stays")
    key_counts = materialize(components.groupBy("identity", is_canonical).count())
    canonical_keys = key_counts.filter("stays").select("identity")
    duplicate_keys = key_counts.filter("NOT stays OR count > 1").select("identity")
    # Match the join key type exactly so the join adds no cast and reuses the preceding shuffle.
    join_key = document_join_key("text").cast(
        canonical_keys.schema["identity"].dataType
    )
    keyed_docs = docs.select(struct("*").alias("row"), join_key.alias("identity"))
    accepted, unresolved = split_by_bloom_filter(
        keyed_docs, duplicate_keys, canonical_keys, sieve_words
    )
    verified = unresolved.dropDuplicates(["identity"]).join(canonical_keys, "identity")
    return union_all([accepted, verified]).select("row.*")


def fingerprint(text: str, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bitwise majority of the word shingles' XXH64 hashes.

    Only A-Z are lowercased, and words are split on ASCII whitespace only. A text with fewer than
    `shingle_words` words is treated as a single shingle.
    """
    words = text.encode().lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_fingerprint_roots(
    fingerprints: DataFrame,
    radius: int,
    tree_size: int = MAX_TREE_SIZE,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return the `connected_components` of distinct `fingerprint` values, identified by `node`."""
    if not 0 <= radius <= tree_size.bit_length() - 3:
        raise ValueError(
            "radius must not be negative, and tree_size at least 2 ** (radius + 2)"
        )
    shards = _shard_fingerprints(fingerprints, radius, tree_size)
    tree_schema = StructType.fromDDL("parents array<int>, edges array<tinyint>")
    forest, metrics = materialize_measuring(
        map_batches(shards, _build_trees, StructType([*shards.schema, *tree_schema])),
        nodes=F.sum(size("nodes")),
    )
    trees = (
        broadcast(forest) if (metrics["nodes"] or 0) <= max_broadcast_nodes else forest
    )
    probes = shards.toDF("mask", "bits", "probes", "probe_nodes").join(
        trees, ["mask", "bits"]
    )
    roots = connected_components(
        map_batches(probes, lambda batches: _search_trees(batches, radius), LINK_SCHEMA)
    )
    discard(shards, forest)
    return roots


def _shard_fingerprints(
    fingerprints: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Return one row per shard of 2 to `tree_size` fingerprints with equal `bits` under `mask`.

    The bits are split into radius + 2 blocks. Fingerprints within the radius match on at least two
    blocks, so each pair of blocks serves as a shard key. Oversized shards are split recursively on
    their unmasked bits. This terminates because fewer free bits allow fewer distinct fingerprints.
    """
    pending, masks, levels = (
        fingerprints.withColumn("mask", _signed_long_literal(0)),
        {0},
        [],
    )
    is_oversized = col("count") > tree_size
    while True:
        refined_masks = {mask: _refine_mask(mask, radius) for mask in masks}
        mask_lookup = map_from_arrays(
            array(*map(_signed_long_literal, refined_masks)),
            array(
                *(
                    array(*map(_signed_long_literal, children))
                    for children in refined_masks.values()
                )
            ),
        )
        assignments = pending.select(
            "fingerprint", "node", explode(mask_lookup[col("mask")]).alias("mask")
        ).withColumn("bits", expr("fingerprint & mask"))
        shard_sizes = prepare_for_skew_join(
            assignments.groupBy("mask", "bits").count().filter("count > 1")
        )
        level, metrics = materialize_measuring(
            assignments.join(shard_sizes, ["mask", "bits"]),
            crowded=count_if(is_oversized),
        )
        levels.append(level)
        if not metrics["crowded"]:
            break
        pending, masks = level.filter(is_oversized).distinct(), set().union(
            *refined_masks.values()
        )
    shards = materialize(
        union_all(levels)
        .filter(~is_oversized)
        .groupBy("mask", "bits")
        .agg(sort_array(collect_set(struct("node", "fingerprint"))).alias("members"))
        .selectExpr(
            "mask",
            "bits",
            "members.fingerprint AS fingerprints",
            "members.node AS nodes",
        )
    )
    discard(*levels)
    return shards


def _refine_mask(mask: int, radius: int) -> list[int]:
    free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    blocks = [sum(free_bits[offset :: radius + 2]) for offset in range(radius + 2)]
    return [mask | block_a | block_b for block_a, block_b in combinations(blocks, 2)]


def _signed_long_literal(unsigned: int) -> Column:
    return lit(unsigned - (unsigned >> 63 << 64)).cast("long")


def _build_trees(batches):
    for batch in batches:
        trees = (
            BKTree.of(fingerprints.as_py()) for fingerprints in batch["fingerprints"]
        )
        layouts = [(tree.parents, tree.edges) for tree in trees]
        yield *batch.columns, [parents for parents, _ in layouts], [
            edges for _, edges in layouts
        ]


def _search_trees(batches, radius: int):
    for batch in batches:
        star_edges = []
        for row in batch.to_struct_array():
            shard = row.as_py()
            tree = BKTree(shard["fingerprints"], shard["parents"], shard["edges"])
            edges = [
                (node, shard["nodes"][match_index])
                for probe, node in zip(
                    shard["probes"], shard["probe_nodes"], strict=True
                )
                for match_index in tree.within(probe, radius)
                if shard["nodes"][match_index] < node
            ]
            if edges:
                star_edges.append(spanning_stars(*np.array(edges).T))
        if star_edges:
            yield np.hstack(star_edges)
