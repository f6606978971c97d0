"""Find large cliques of near-duplicate vectors without pairwise comparisons.

Vectors within half the threshold angle of a centroid are within the full angle of each other. A
million near duplicates therefore need a million centroid comparisons, not half a trillion pairwise.
"""

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    zip_with,
)

from shiptally.llm.corpus import let
from shiptally.operators.frames import prepare_for_skew_join
from shiptally.sources.scratch import materialize, temporary_steps

# Well above the rounding error of a double-precision cosine similarity.
FLOAT_TOLERANCE = 1e-9


def find_cliques(
    vectors: DataFrame, large_buckets: DataFrame, threshold: float
) -> DataFrame:
    """Return each clique member's `slot`, `node`, `clique`, intra-clique `links` and `root` node.

    `vectors` has columns slot, node, copies and embedding. `large_buckets` has one row per `slot`
    and oversized bucket (`crowd`) that contains it. `crowd` values must sort by bucket size.
    """
    with temporary_steps() as retain:
        anchored = materialize(
            _assign_anchors(materialize(large_buckets))
            .join(vectors, "slot")
            .select(
                "slot",
                "node",
                "copies",
                "anchor",
                _normalize_vector(col("embedding")).alias("unit"),
            )
        )
        centroids = (
            anchored.select("anchor", posexplode("unit"))
            .groupBy("anchor", "pos")
            .agg(F.sum("col").alias("total"))
            .groupBy("anchor")
            .agg(sort_array(collect_list(struct("pos", "total"))).alias("totals"))
            .select("anchor", _normalize_vector(col("totals.total")).alias("centre"))
        )
        is_close = (
            _dot(col("unit"), col("centre"))
            >= sqrt((1 + threshold) / 2) + FLOAT_TOLERANCE
        )
        near_centroid = anchored.join(
            prepare_for_skew_join(centroids), "anchor"
        ).filter(is_close)
        members = materialize(near_centroid.drop("unit", "centre"))
        cliques = members.groupBy("anchor").agg(
            F.min("slot").alias("clique"),
            F.min("node").alias("root"),
            F.sum("copies").alias("size"),
        )
        result = members.join(prepare_for_skew_join(cliques), "anchor").selectExpr(
            "slot", "node", "clique", "size - copies AS links", "root"
        )
        return retain(materialize(result))


def _assign_anchors(large_buckets: DataFrame) -> DataFrame:
    """Assign each slot an `anchor` bucket that nearly all vectors in its dense cluster share.

    Most of a cluster's vectors have the same largest bucket. To include the rest, each vector's
    anchor is chosen by majority vote among the members of its own largest bucket.
    """
    largest_buckets = large_buckets.groupBy("slot").agg(F.max("crowd").alias("largest"))
    bucket_anchors = (
        large_buckets.join(largest_buckets, "slot")
        .groupBy("crowd", "largest")
        .count()
        .groupBy("crowd")
        .agg(F.max(struct("count", "largest"))["largest"].alias("anchor"))
    )
    return largest_buckets.join(
        prepare_for_skew_join(bucket_anchors), col("largest") == col("crowd")
    )


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _normalize_vector(vector: Column) -> Column:
    """L2-normalize a vector, scaling by its largest magnitude first to avoid over- or underflow."""

    def divide(values: Column, divisor: Column) -> Column:
        return let(divisor, lambda d: transform(values, lambda x: try_divide(x, d)))

    scaled = divide(
        vector, greatest(array_max(vector), -array_min(vector)).cast("double")
    )
    return let(scaled, lambda values: divide(values, F.sqrt(_dot(values, values))))
