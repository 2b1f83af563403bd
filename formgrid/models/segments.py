"""Cluster codes by their variable sets to split a sparse report into narrower sheets."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formgrid.keys import CODE_KEY
from formgrid.models.features import sparse_vector
from formgrid.operators.pivot import collect_entries
from formgrid.operators.skew import lookup_join
from formgrid.session import map_concurrently
from formgrid.storage import files
from formgrid.storage.scratch import cached, stage

_PATTERNS_PER_TASK = 50_000


def segment_codes(
    facts: DataFrame, shares_path: str, k: int = 6, n_init: int = 4
) -> DataFrame:
    """Assign each code to one of ``k`` segments and compute its squared distance to the centroid.

    Writes the ``share`` of each segment's codes that have each variable to ``shares_path``.
    Codes with identical variable sets are deduplicated into one weighted pattern for clustering.
    """
    variables = F.sort_array(F.collect_set("variable")).alias("variables")
    codes = facts.groupBy(*CODE_KEY).agg(variables)
    codes = stage(
        codes.withColumn("pattern", F.sha2(F.to_json("variables"), 256)), "codes"
    )
    patterns = codes.groupBy("pattern", "variables").agg(F.count("*").alias("n_codes"))
    patterns = _cluster_patterns(stage(patterns, "patterns"), k, n_init)

    exploded = patterns.withColumn("variable", F.explode("variables"))
    segment_sizes = patterns.groupBy("segment").agg(
        F.sum("n_codes").alias("n_segment_codes")
    )
    shares = (
        exploded.groupBy("segment", "variable")
        .agg(F.sum("n_codes").alias("n_codes"))
        .join(segment_sizes, "segment")
        .withColumn("share", F.col("n_codes") / F.col("n_segment_codes"))
    )
    shares = files.publish_table(shares, shares_path).select(
        "segment", "variable", "share"
    )

    # For a binary vector x and centroid m, |x - m|^2 = |m|^2 + sum(1 - 2 * m_i) where x_i = 1.
    norms = shares.groupBy("segment").agg(F.sum(F.pow("share", 2)).alias("norm"))
    distances = (
        lookup_join(exploded, shares, ["segment", "variable"])
        .groupBy("pattern", "segment")
        .agg(
            F.count("*").alias("n_variables"),
            F.sum(1 - 2 * F.col("share")).alias("own"),
        )
        .join(norms, "segment")
        .withColumn("distance", F.greatest(F.col("norm") + F.col("own"), F.lit(0.0)))
    )
    assignments = lookup_join(codes.drop("variables"), distances, ["pattern"])
    return assignments.select(*CODE_KEY, "n_variables", "segment", "distance")


def _vectorize_patterns(patterns: DataFrame) -> DataFrame:
    exploded = patterns.select(
        "pattern", "n_codes", F.explode("variables").alias("variable")
    )
    column_no = F.row_number().over(Window.orderBy("variable"))
    variable_index = stage(
        exploded.select("variable").distinct().withColumn("column_no", column_no),
        "names",
    )
    cells = lookup_join(exploded, variable_index, ["variable"]).withColumn(
        "value", F.lit(1.0)
    )
    features = sparse_vector(F.col("entries"), variable_index.count()).alias("features")
    return collect_entries(cells, ["pattern", "n_codes"]).select(
        "pattern", "n_codes", features
    )


def _cluster_patterns(patterns: DataFrame, k: int, n_init: int) -> DataFrame:
    """Assign each pattern a ``segment`` using the lowest-cost of ``n_init`` k-means runs."""
    n_patterns = patterns.count()
    if min(k, n_patterns) <= 1:
        return patterns.withColumn("segment", F.lit(0))

    # Initialization samples by row position, so partitioning and order must depend only on the patterns.
    partitioned = _vectorize_patterns(patterns).repartition(
        n_patterns // _PATTERNS_PER_TASK + 1, "pattern"
    )
    with cached(partitioned.sortWithinPartitions("pattern")) as vectors:

        # With few patterns, each initialization step adds a center, so k steps yield k centers.
        def fit_kmeans(seed: int) -> KMeansModel:
            kmeans = KMeans(
                k=min(k, n_patterns), initSteps=k, seed=seed, weightCol="n_codes"
            )
            return kmeans.setPredictionCol("segment").fit(vectors)

        models = map_concurrently(patterns.sparkSession, fit_kmeans, range(n_init))
        min_cost = min(model.summary.trainingCost for model in models)
        best_model = next(
            model
            for model in models
            if model.summary.trainingCost <= min_cost * (1 + 1e-9) + 1e-9
        )
        segments = best_model.transform(vectors).select("pattern", "segment")
        return stage(patterns.join(segments, "pattern"), "patterns")
