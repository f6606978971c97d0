"""Near-duplicate embedding detection by cosine similarity, prefiltered with binary codes.

Exact duplicates are merged first. The remaining vectors are assigned to LSH buckets, shuffling only
their codes. A pair is pruned if the upper confidence bound of its estimated similarity is below the
threshold. Full vectors are fetched only for the candidate pairs and compared in double precision,
so there are no false positives. Links (matching pairs) are counted in the task that finds them
rather than materialized. Oversized buckets are split into tiles of bounded size. If a large cluster
of near duplicates causes the skew, `find_cliques` resolves all of its internal pairs at once.

Vectors that are null, empty or zero, or contain a null or non-finite element, never match. Neither
do vectors of different dimensions. The threshold is inclusive. Duplicate rows get the same result
and count as one vector. A row with a null `vec_id` has no links or component and is kept. Other
columns are ignored, and empty input produces empty output.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_distinct,
    exists,
    expr,
    forall,
    lit,
    max_by,
    monotonically_increasing_id,
    percentile,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shiptally.llm.binary_codes import LshBands, Quantizer, VectorDistribution
from shiptally.llm.cliques import find_cliques
from shiptally.llm.workers import map_batches
from shiptally.operators.components import connected_components, spanning_stars
from shiptally.operators.frames import prepare_for_skew_join, union_all
from shiptally.sources.scratch import discard, materialize, materialize_measuring

BUCKET_KEY = ["dimensions", "band", "bucket"]
TILE_KEY = [*BUCKET_KEY, "low", "high"]
CODES_SCHEMA = (
    "slot long, dimensions int, code binary, factors array<float>, buckets array<long>"
)
MATCHES_SCHEMA = "slot long, links long, node long, root long"
PAIR_BATCH_SIZE = 1 << 12
# Fraction of vectors the LSH bands are tuned for; those with the smallest residuals are excluded.
TARGET_COVERAGE = 0.99


def find_embedding_components(
    embeddings: DataFrame,
    *,
    threshold: float = 0.95,
    num_deviations: float = 4.0,
    miss_rate: float = 1e-4,
    bucket_size: int = 256,
    tile_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Cluster near duplicates and return each row's `vec_id`, `n_links`, `component_id` and `kept`.

    `n_links` counts the other vectors whose `embedding` has a cosine similarity of at least
    `threshold` with the row's. `component_id` is the smallest `vec_id` in the connected component,
    and that vector is kept. A link is missed if its estimate is more than `num_deviations` error
    bounds too low, or if its vectors share no bucket. The latter has probability `miss_rate` at the
    threshold and drops quickly above it, but can be higher for the 1% of vectors nearest the mean.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    hashed = embeddings.select("vec_id", "embedding", _vector_digest().alias("digest"))
    deduped, metrics = materialize_measuring(
        _deduplicate_vectors(hashed), vectors=F.count("*")
    )
    direction, distribution = _estimate_mean_direction(deduped, metrics["vectors"])
    bands = LshBands(distribution, threshold, bucket_size, miss_rate, seed)
    search = SimilaritySearch(
        bands.shift * direction, bands, threshold, num_deviations, seed
    )

    codes = materialize(
        map_batches(deduped.select("slot", "embedding"), search.encode, CODES_SCHEMA)
    )
    cliques = _find_large_bucket_cliques(deduped, codes, threshold, 2 * tile_size)
    tiles = _split_into_tiles(
        codes.join(cliques.select("slot", "clique"), "slot", "left"), tile_size
    )
    candidates = tiles.groupBy(*TILE_KEY).applyInArrow(
        lambda tile: search.screen(tile), tiles.schema
    )
    matches = materialize(
        candidates.join(deduped.drop("digest"), "slot")
        .groupBy(*TILE_KEY)
        .applyInArrow(lambda tile: search.verify(tile), MATCHES_SCHEMA)
    )
    matches = union_all([matches, cliques])
    discard(codes)

    roots = connected_components(matches.filter("node != root"))
    components_by_digest = (
        deduped.join(
            matches.groupBy("slot").agg(F.sum("links").alias("links")), "slot", "left"
        )
        .join(roots, "node", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(links, 0) AS links",
            "coalesce(root, node) AS root",
        )
    )
    return (
        hashed.join(components_by_digest, "digest", "left")
        .selectExpr(
            "vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(root, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


class SimilaritySearch:
    """Executor-side steps: encode vectors, prefilter each tile's pairs and verify candidates."""

    def __init__(
        self,
        centre: np.ndarray,
        bands: LshBands,
        threshold: float,
        num_deviations: float,
        seed: int,
    ):
        self._bands = bands
        self._threshold = threshold
        self._deviations = num_deviations
        self._centre, self._seed = centre, seed
        self._quantizers: dict[int, Quantizer] = {}

    def encode(self, batches):
        for rows, unit_vectors in _unit_vectors_by_dimension(batches):
            dimensions = unit_vectors.shape[1]
            residuals = (
                unit_vectors - self._centre
                if dimensions == len(self._centre)
                else unit_vectors
            )
            norms = np.linalg.norm(residuals, axis=1, keepdims=True)
            signs, factors = self._quantizer(dimensions).encode(residuals / norms)
            yield (
                rows["slot"],
                [dimensions] * len(rows),
                [code.tobytes() for code in np.packbits(signs, axis=2)],
                np.hstack([factors, norms]).tolist(),
                list(self._bands.buckets(signs)),
            )

    def screen(self, tile: pa.Table) -> pa.Table:
        """Return the rows of a tile that belong to at least one candidate pair."""
        return tile.take(np.unique(self._open_pairs(tile)))

    def verify(self, tile: pa.Table) -> pa.Table:
        """Return each matched row's link count and smallest connected node within the tile."""
        left, right = self._open_pairs(tile)
        vectors, norms = _scale_vectors(tile["embedding"].combine_chunks())
        pair_batches = np.array_split(
            np.stack([left, right]), 1 + len(left) // PAIR_BATCH_SIZE, axis=1
        )
        dot_products = [
            np.einsum("pd,pd->p", *vectors[pairs]) for pairs in pair_batches
        ]
        cosines = np.concatenate(dot_products) / (norms[left] * norms[right])
        left = left[cosines >= self._threshold]
        right = right[cosines >= self._threshold]
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        root_by_node = dict(
            zip(*spanning_stars(nodes[left], nodes[right]), strict=True)
        )
        roots = np.array([root_by_node.get(node, node) for node in nodes])
        matches = pa.table(
            {"slot": tile["slot"], "links": link_counts, "node": nodes, "root": roots}
        )
        return matches.filter(link_counts > 0)

    def _open_pairs(self, tile: pa.Table) -> np.ndarray:
        """Return row indices (2 x pairs) of the candidates whose upper bound meets the threshold.

        To avoid double counting, a pair belongs to its clique or the first band it collides in.
        """
        dimensions, band, _, low, high = (
            tile[column][0].as_py() for column in TILE_KEY
        )
        codes = np.frombuffer(b"".join(tile["code"].to_pylist()), np.uint8)
        signs = np.unpackbits(codes).reshape(len(tile), 2, -1)
        factors = tile["factors"].combine_chunks().flatten().to_numpy().reshape(-1, 3)
        parts = tile["part"].to_numpy()
        slots = tile["slot"].to_numpy()
        left = np.flatnonzero(parts == low)
        right = np.flatnonzero(parts == high)
        estimate, deviation = self._quantizer(dimensions).estimate(
            signs, factors, left, right
        )
        # Centring preserves distances, so the residual norms determine the required cosine.
        norm_a = factors[left, 2, None]
        norm_b = factors[right, 2]
        min_cosine = (norm_a * norm_a + norm_b * norm_b - 2 * (1 - self._threshold)) / (
            2 * norm_a * norm_b
        )
        is_candidate = estimate + self._deviations * deviation >= min_cosine
        cliques = pc.coalesce(tile["clique"], tile["slot"]).to_numpy()
        is_candidate &= cliques[left, None] != cliques[right]
        if low == high:
            is_candidate &= slots[left, None] < slots[right]
        rows, columns = np.nonzero(is_candidate)
        pairs = np.stack([left[rows], right[columns]])
        if len(rows):
            for earlier_buckets in self._bands.buckets(signs).T[:band]:
                pairs = pairs[:, earlier_buckets[pairs[0]] != earlier_buckets[pairs[1]]]
        return pairs

    def _quantizer(self, dimensions: int) -> Quantizer:
        if dimensions not in self._quantizers:
            self._quantizers[dimensions] = Quantizer(dimensions, self._seed)
        return self._quantizers[dimensions]


def _vector_digest() -> Column:
    """Return a 128-bit hash of the embedding, or null if the row is ineligible for matching."""
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return when(is_valid, array(*(xxhash64(lit(salt), "embedding") for salt in (1, 2))))


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Deduplicate vectors, adding a unique `slot`, the minimum id (`node`) and a `copies` count."""
    valid_df = df.filter("digest IS NOT NULL")
    vectors = valid_df.select("digest", "embedding").dropDuplicates(["digest"])
    id_stats = valid_df.groupBy("digest").agg(
        F.min("vec_id").cast("long").alias("node"),
        count_distinct("vec_id").alias("copies"),
    )
    return vectors.join(id_stats, "digest").withColumn(
        "slot", monotonically_increasing_id()
    )


def _estimate_mean_direction(
    deduped: DataFrame, num_vectors: int
) -> tuple[np.ndarray, VectorDistribution]:
    """Return the mean direction and distribution of the vectors with the most common dimension."""

    def compute_partial_sums(batches):
        for _, unit_vectors in _unit_vectors_by_dimension(batches):
            count, dimensions = unit_vectors.shape
            yield [dimensions] * dimensions, range(dimensions), [
                count
            ] * dimensions, unit_vectors.sum(0)

    def compute_cosines(batches):
        return (
            [unit_vectors @ direction]
            for _, unit_vectors in _unit_vectors_by_dimension(batches)
        )

    vectors = deduped.select("embedding")
    mean_df = (
        map_batches(
            vectors,
            compute_partial_sums,
            "dimensions int, place int, n long, total double",
        )
        .groupBy("dimensions", "place")
        .agg(F.sum("n").alias("n"), expr("round(sum(total) / sum(n), 6) AS mean"))
        .groupBy("dimensions", "n")
        .agg(sort_array(collect_list(struct("place", "mean")))["mean"].alias("mean"))
        .agg(max_by("mean", struct("n", "dimensions")))
    )
    mean = np.array(mean_df.first()[0] or [])
    mean_norm = np.linalg.norm(mean)
    direction = mean / (mean_norm or 1)
    cosines = map_batches(
        vectors.filter(size("embedding") == len(mean)), compute_cosines, "cosine double"
    )
    cosine_quantile = (
        cosines.agg(percentile(F.round("cosine", 3), TARGET_COVERAGE)).first()[0] or 0
    )
    return direction, VectorDistribution(
        num_vectors, max(1, len(mean)), min(1, mean_norm), cosine_quantile
    )


def _unit_vectors_by_dimension(batches):
    """Group each batch by vector dimension and yield the rows with their L2-normalized vectors."""
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"]).to_numpy()
        for dimensions in np.unique(lengths).tolist():
            rows = batch.filter(lengths == dimensions)
            vectors, norms = _scale_vectors(rows["embedding"])
            yield rows, vectors / norms[:, None]


def _explode_buckets(codes: DataFrame) -> DataFrame:
    return codes.selectExpr("*", "posexplode(buckets) AS (band, bucket)").drop(
        "buckets"
    )


def _find_large_bucket_cliques(
    deduped: DataFrame, codes: DataFrame, threshold: float, max_rows: int
) -> DataFrame:
    """Find cliques in the buckets that exceed `max_rows`, the capacity of one tile."""
    bucket_sizes = _explode_buckets(codes).groupBy(*BUCKET_KEY).count()
    oversized, metrics = materialize_measuring(
        bucket_sizes.filter(col("count") > max_rows), n=F.count("*")
    )
    if not metrics["n"]:
        return deduped.selectExpr("slot", "slot AS clique").limit(0)
    bucket_struct = struct("count", *BUCKET_KEY).alias("crowd")
    large_buckets = (
        _explode_buckets(codes)
        .join(oversized, BUCKET_KEY)
        .select("slot", bucket_struct)
    )
    return find_cliques(deduped, large_buckets, threshold)


def _split_into_tiles(codes: DataFrame, tile_size: int) -> DataFrame:
    """Split each bucket's codes into parts, where tile (low, high) compares two of the parts.

    A clique that makes up most of a bucket gets dedicated parts, numbered after the remaining
    (`loose`) ones. The dedicated parts are not compared with each other.
    """
    bucketed = _explode_buckets(codes)
    layouts = (
        bucketed.groupBy(*BUCKET_KEY, "clique")
        .count()
        .groupBy(*BUCKET_KEY)
        .agg(
            F.sum("count").alias("size"), F.max(struct("count", "clique")).alias("most")
        )
        .filter("size > 1")
        .selectExpr(
            "*",
            "IF(most.clique IS NULL OR 2 * most.count <= size, 0, most.count) AS held",
        )
        .selectExpr(
            *BUCKET_KEY,
            "IF(held > 0, most.clique, NULL) AS core",
            f"ceil((size - held) / {tile_size}) AS loose",
            f"ceil(held / {tile_size}) AS tight",
        )
        .filter("loose > 0")
    )
    part_expr = "IF(clique = core, loose + pmod(xxhash64(slot), tight), pmod(xxhash64(slot), loose))"
    return (
        bucketed.join(prepare_for_skew_join(layouts), BUCKET_KEY)
        .selectExpr(
            "*",
            f"{part_expr} AS part",
            "IF(clique = core, loose, loose + tight) AS partners",
        )
        .selectExpr("*", "explode(sequence(0, partners - 1)) AS other")
        .selectExpr("*", "least(part, other) AS low", "greatest(part, other) AS high")
        .select(*TILE_KEY, "part", "slot", "clique", "code", "factors")
    )


def _scale_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors and norms, scaled by a power of two to avoid over- or underflow."""
    vectors = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors, -exponents)
    return vectors, np.linalg.norm(vectors, axis=1)
