"""Test connected components, SimHash and embedding links against brute-force references."""

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shiptally.llm import jobs, simhash
from shiptally.llm.binary_codes import LshBands, Quantizer, VectorDistribution
from shiptally.llm.bktree import BKTree
from shiptally.llm.embeddings import find_embedding_components
from shiptally.operators.components import LINK_SCHEMA, connected_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import read_rows, rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def label_components(nodes, links) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in links:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def fingerprint_by_hand(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2)) if words
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_components(fingerprints: dict, radius: int = 2) -> dict:
    pairs = combinations(fingerprints.items(), 2)
    links = [(a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= radius]
    return label_components(fingerprints, links)


def clustered_fingerprints(seed: int) -> list[int]:
    """Generate three fingerprint clusters; one varies in so few bits that its shards are skewed."""
    rng, fingerprints = random.Random(seed), set()
    for bits in (range(64), range(40), range(0, 64, 4)):
        center = rng.getrandbits(64)
        for _ in range(120):
            fingerprints.add(
                center ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 6)))
            )
    return rng.sample(sorted(fingerprints), len(fingerprints))


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def test_connected_components_merges_chains_and_hubs_across_tasks(spark):
    rng = random.Random(2)
    links = [
        *pairwise(rng.sample(range(300), 300)),
        *pairwise(range(-200, -1)),
        (999, 999),
    ]
    links += [(900, n) for n in range(400, 600)] + [(rng.randrange(600, 900), 650)] * 2
    expected = label_components({node for link in links for node in link}, links)
    rng.shuffle(links)
    result_df = connected_components(
        make_df(spark, links, LINK_SCHEMA).repartition(4), links_per_task=200
    )
    assert rows(result_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_reconstructed_bktree_matches_linear_scan(radius):
    values = clustered_fingerprints(radius)
    original_tree = BKTree.of(list(map(signed, values)))
    tree = BKTree(values, original_tree.parents, original_tree.edges)
    for query in values[::5] + [0, values[0] ^ 1]:
        expected = [
            n for n, value in enumerate(values) if (value ^ query).bit_count() <= radius
        ]
        assert sorted(tree.within(signed(query), radius)) == expected


@pytest.mark.parametrize(
    ("radius", "tree_size", "broadcast"), [(2, 16, 0), (3, 1024, 10**6)]
)
def test_finds_all_links_in_skewed_shards_with_or_without_broadcast(
    spark, radius, tree_size, broadcast
):
    values = dict(enumerate(clustered_fingerprints(7)))
    df = make_df(
        spark, [*enumerate(map(signed, values.values()))], "node long, fingerprint long"
    )
    roots = collect_by_id(
        simhash.find_fingerprint_roots(df, radius, tree_size, broadcast), "root"
    )
    assert {n: roots.get(n, n) for n in values} == reference_components(values, radius)


def test_fingerprints_edge_case_documents_and_keeps_one_per_component(spark):
    long_text = prose(1, 3000)
    texts = [
        long_text,
        long_text.upper(),
        f"{long_text} more",
        "ONE",
        "a b c d",
        prose(2),
    ]
    docs = make_edge_case_documents(spark, texts)
    fingerprints = dict(enumerate(map(fingerprint_by_hand, EDGE_CASE_TEXTS + texts)))
    roots = reference_components(fingerprints)
    assert [roots[n] for n in (1, 2, 10, 11, 12)] == [0, 0, 9, 9, 3]
    expected = {n: (signed(fingerprints[n]), roots[n]) for n in fingerprints} | {
        None: (0, None)
    }
    assert (
        collect_by_id(
            simhash.find_simhash_components(docs), "fingerprint", "component_id"
        )
        == expected
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.schema.names == docs.schema.names
    assert rows(deduplicated_df, "doc_id") == [
        (None,),
        *((n,) for n in sorted(set(roots.values()))),
    ]


@pytest.mark.parametrize("sieve_words", [1, 1000])
def test_deduplication_is_independent_of_prefilter_size(spark, sieve_words):
    docs = documents(spark, [prose(n % 200) for n in range(600)])
    duplicated_df = docs.union(docs.filter("doc_id % 50 = 0"))
    deduplicated_df = simhash.drop_near_duplicates(
        duplicated_df, sieve_words=sieve_words
    )
    assert rows(deduplicated_df) == rows(docs.filter("doc_id < 200"))


def test_text_job_matches_brute_force(spark, tiny):
    fingerprints = {
        r["doc_id"]: fingerprint_by_hand(r["text"])
        for r in read_rows(tiny, "documents")
    }
    expected = {
        n: (f"{fingerprints[n]:016x}", root)
        for n, root in reference_components(fingerprints).items()
    }
    assert (
        collect_by_id(
            jobs.near_duplicate_texts(spark, tiny), "fingerprint", "component_id"
        )
        == expected
    )


def test_empty_tables_have_no_components(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
    assert find_embedding_components(make_df(spark, [], VECTORS_SCHEMA)).isEmpty()


@pytest.mark.parametrize("cosine", [0.0, 0.6, 0.95])
def test_quantized_cosine_estimates_are_unbiased_and_within_error_bounds(cosine):
    unit_vectors = np.zeros((2, 16))
    unit_vectors[:, :2] = [1, 0], [cosine, np.sqrt(1 - cosine**2)]
    errors, bounds = [], []
    for seed in range(400):
        quantizer = Quantizer(16, seed)
        estimate, bound = quantizer.estimate(
            *quantizer.encode(unit_vectors), np.array([0]), np.array([1])
        )
        errors.append(estimate.item() - cosine)
        bounds.append(bound.item())
    assert abs(np.mean(errors)) < 3 * np.std(errors) / np.sqrt(len(errors))
    normalized_errors = np.divide(errors, bounds)
    assert np.std(normalized_errors) < 1 and np.abs(normalized_errors).max() < 4


@pytest.mark.parametrize("mean_cosine", [0, 0.7])
def test_links_near_threshold_and_in_dense_cluster_match_brute_force(
    spark, mean_cosine
):
    rng = np.random.default_rng(0)
    centers = rng.normal(np.sqrt(mean_cosine), np.sqrt(1 - mean_cosine), size=(60, 32))
    borderline = np.repeat(centers, 8, axis=0) + rng.normal(0, 0.23, (480, 32))
    dense_cluster = centers[0] + rng.normal(0, 0.05, (250, 32))
    vectors = rng.permutation(
        np.vstack([borderline, dense_cluster, borderline[:20], 3 * borderline[20:30]])
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = label_components(range(len(unit_vectors)), np.argwhere(adjacency).tolist())
    expected = {n: (adjacency[n].sum(), root, n == root) for n, root in roots.items()}
    df = make_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    result_df = find_embedding_components(df, bucket_size=64, tile_size=100)
    assert collect_by_id(result_df, "n_links", "component_id", "kept") == expected


def test_lsh_is_subquadratic_with_high_recall_on_anisotropic_vectors():
    def measure_comparisons_and_recall(size: int) -> tuple[float, float]:
        rng = np.random.default_rng(size)
        vectors = rng.normal(np.sqrt(0.7), np.sqrt(0.3), (size, 64)).astype(np.float32)
        vectors[1::20] = vectors[::20] + rng.normal(0, 0.3, (size // 20, 64))
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        mean_norm = np.linalg.norm(unit_vectors.mean(axis=0))
        direction = unit_vectors.mean(axis=0) / mean_norm
        distribution = VectorDistribution(
            size, 64, mean_norm, np.quantile(unit_vectors @ direction, 0.99)
        )
        bands = LshBands(distribution, 0.95, 256, 1e-4, 0)
        quantizer = Quantizer(64, 0)
        batches = np.split(unit_vectors - bands.shift * direction, size // 5000)
        buckets = np.vstack(
            [bands.buckets(quantizer.encode(batch)[0]) for batch in batches]
        )
        hits = []
        for queries in np.split(np.arange(0, size, 20), size // 5000):
            query_indices, neighbors = np.nonzero(
                unit_vectors[queries] @ unit_vectors.T >= 0.95
            )
            shares_bucket = (buckets[queries[query_indices]] == buckets[neighbors]).any(
                axis=1
            )
            hits.extend(shares_bucket[queries[query_indices] != neighbors])
        return sum((np.bincount(band) ** 2).sum() / 2 for band in buckets.T), np.mean(
            hits
        )

    (small_cost, _), (large_cost, recall) = map(
        measure_comparisons_and_recall, (25_000, 100_000)
    )
    assert large_cost < 8 * small_cost and recall > 0.99


def test_counts_links_in_cluster_too_large_to_enumerate_pairs(spark):
    size = 30_000
    embedding_expr = (
        "transform(sequence(1, 8), k -> k + pmod(xxhash64(id, k), 1000) / 10000D)"
    )
    df = spark.range(size).selectExpr("id AS vec_id", f"{embedding_expr} AS embedding")
    result_df = find_embedding_components(df).groupBy("n_links", "component_id").count()
    assert rows(result_df) == [(size - 1, 0, size)]


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    records = list(enumerate(invalid_vectors * 2))
    records += [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e290]),
        (22, [1e-320, 0.0]),
    ]
    records += [(23, [1.0, 0.0, 0.0]), (24, [-1.0, 0.0]), (None, [1.0, 0.0])]
    result_df = find_embedding_components(
        with_conflicting_columns(make_df(spark, records, VECTORS_SCHEMA))
    )
    assert rows(result_df) == [
        (None, 0, None, True),
        *((n, 0, n, True) for n in range(12)),
        *((n, 2, 20, n == 20) for n in (20, 20, 21, 22)),
        *((n, 0, n, True) for n in (23, 24)),
    ]


def test_cosine_threshold_is_inclusive(spark):
    df = make_df(
        spark, [(1, [1.0, 0.0]), (2, [4.0, 3.0]), (3, [4.0, -3.0001])], VECTORS_SCHEMA
    )
    assert collect_by_id(find_embedding_components(df, threshold=0.8), "n_links") == {
        1: 1,
        2: 1,
        3: 0,
    }
