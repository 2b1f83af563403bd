"""Build feature vectors from free-form attributes and save models with their feature metadata."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from formgrid.functions.values import parse_amount
from formgrid.keys import RECORD
from formgrid.models.rare import Objective, fit_effects
from formgrid.operators.cells import filled, last_values
from formgrid.operators.facts import active_attributes
from formgrid.operators.pivot import collect_entries
from formgrid.operators.skew import lookup_join
from formgrid.storage import files
from formgrid.storage.scratch import stage, workspace

# Hash buckets shared by the text values of all variables, so identifiers and free text cannot make
# the model grow with the record count. Each numeric variable gets two dedicated features.
TEXT_BUCKETS = 1 << 20

# Number of most frequent text features fitted by Spark's solver. The rest are fitted by aggregation.
COMMON_TEXTS = 1 << 13

# Pseudo-count for feature scaling. Scaling gives rare and common features comparable weight, while
# smoothing keeps a single record from producing a nonzero coefficient.
_SMOOTHING = 10

_FEATURE_KEY = ["kind", "name"]


def record_fields(attributes: DataFrame) -> DataFrame:
    """Return the latest active value per record and variable, dropping those that are empty."""
    named_attrs = active_attributes(attributes).filter(F.isnotnull("variable"))
    return filled(last_values(named_attrs, ["record_id", "source", "variable"])).drop(
        "seq"
    )


def signed_log(number: Column) -> Column:
    """Apply a sign-preserving log1p to put amounts of any sign or magnitude on one scale."""
    return F.signum(number) * F.log1p(F.abs(number))


def histogram_percentiles(
    df: DataFrame, keys: Sequence[str], log_col: str
) -> DataFrame:
    """Compute count ``n`` and percentiles 1, 50 and 99 (``low``, ``middle``, ``high``) per key.

    Uses exact percentiles over a histogram, which is compact and, unlike a sketch, independent of
    row order.
    """
    bins = df.groupBy(*keys, (F.rint(F.col(log_col) * 100) / 100).alias("bin")).count()
    percentiles = (
        F.percentile("bin", quantile, F.col("count")).alias(name)
        for name, quantile in (("low", 0.01), ("middle", 0.5), ("high", 0.99))
    )
    return bins.groupBy(*keys).agg(F.sum("count").alias("n"), *percentiles)


def discover_features(records: DataFrame, fields: DataFrame) -> DataFrame:
    """Index all features found in the records, leaving feature selection to regularization."""
    n_records, n = max(1, records.count()), F.col("n")
    # The 1st to 99th percentile range spans roughly four standard deviations.
    numeric_variance = F.pow((F.col("high") - F.col("low")) / 4, 2)
    variance = F.when(F.col("kind") == "size", numeric_variance).otherwise(
        1 - n / n_records
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("kind").orderBy(n.desc(), "name")
    )
    feature_stats = histogram_percentiles(
        _candidate_features(records, fields), _FEATURE_KEY, "size"
    )
    is_rare = (F.col("kind") == "level") & (frequency_rank > COMMON_TEXTS)
    return feature_stats.withColumn("is_rare", is_rare).withColumns(
        {
            "scale": F.sqrt(n_records / (n * variance + _SMOOTHING)),
            "column_no": F.row_number().over(Window.orderBy("is_rare", *_FEATURE_KEY)),
        }
    )


def vectorize(records: DataFrame, fields: DataFrame, features: DataFrame) -> DataFrame:
    """Add a sparse ``features`` vector, with zeros for missing values and soft-clipped outliers.

    Rare features go in a separate ``rare`` column. Their sum, ``shift``, is their contribution to
    the linear predictor once training has multiplied each feature's ``scale`` by its coefficient.
    """
    clipped = F.least(F.greatest("size", "low"), "high")
    centered = clipped + F.asinh(F.col("size") - clipped) - F.col("middle")
    value = F.when(F.col("kind") == "size", centered).otherwise(1.0) * F.col("scale")
    matched = lookup_join(_candidate_features(records, fields), features, _FEATURE_KEY)
    joined = records.join(
        collect_entries(matched.withColumn("value", value), RECORD), RECORD, "left"
    )
    entries = F.array_distinct(F.coalesce("entries", F.array()))
    n_common = features.filter(~F.col("is_rare")).count()
    split_columns = {
        "common": F.filter("entries", lambda entry: entry["column_no"] <= n_common),
        "rare": F.filter("entries", lambda entry: entry["column_no"] > n_common),
    }
    shift = F.aggregate("rare.value", F.lit(0.0), lambda acc, x: acc + x)
    return (
        joined.withColumn("entries", entries)
        .withColumns(split_columns)
        .withColumns(
            {"features": sparse_vector(F.col("common"), n_common), "shift": shift}
        )
        .drop("entries", "common")
    )


def sparse_vector(entries: Column, size: int) -> Column:
    """Convert sorted ``(column_no, value)`` pairs to an ML vector, via JSON to stay in the JVM."""
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(max(1, size)).alias("size"),
        F.transform(entries, lambda entry: entry["column_no"] - 1).alias("indices"),
        entries["value"].alias("values"),
    )
    return F.from_json(F.to_json(F.array(vector_struct)), ArrayType(VectorUDT()))[0]


def _candidate_features(records: DataFrame, fields: DataFrame) -> DataFrame:
    """Emit a ``level`` feature per text value, and ``present`` and ``size`` features per number."""
    is_text = F.isnull("size")
    kinds = F.when(is_text, F.lit(["level"])).otherwise(F.lit(["present", "size"]))
    bucket = F.pmod(F.xxhash64("variable", "value"), F.lit(TEXT_BUCKETS)).cast("string")
    matched_fields = fields.join(records, RECORD, "left_semi")
    return matched_fields.withColumn("size", signed_log(parse_amount("value"))).select(
        *RECORD,
        F.explode_outer(kinds).alias("kind"),
        F.when(is_text, bucket).otherwise(F.col("variable")).alias("name"),
        "size",
    )


@dataclass(frozen=True)
class SavedModel:
    """A fitted pipeline and its feature metadata, as stored in a model directory."""

    features: DataFrame
    pipeline: PipelineModel

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SavedModel:
        """Load a model saved by :func:`train`."""
        features = spark.read.parquet(f"{model_dir}/features")
        if "is_rare" not in features.columns:
            features = features.withColumn("is_rare", F.lit(False))
        return cls(features, PipelineModel.load(f"{model_dir}/pipeline"))

    def apply(self, records: DataFrame, fields: DataFrame) -> DataFrame:
        """Vectorize the records and add the model's output columns."""
        return self.pipeline.transform(vectorize(records, fields, self.features))


def train(
    examples: DataFrame,
    fields: DataFrame,
    fit_fn: Callable[[DataFrame], list[Transformer]],
    objective_fn: Callable[[DataFrame], Objective | None],
    model_dir: str,
) -> None:
    """Vectorize records that have a ``label``, fit pipeline stages with ``fit_fn`` and save them.

    Features are derived from these records only. Rare features are then fitted using the objective
    that ``objective_fn`` builds from the pipeline's output. A constant model has no objective.
    """
    spark = examples.sparkSession
    with workspace(spark), files.publishing(spark, model_dir) as staging_dir:
        labelled = stage(examples.select(*RECORD, "label"), "examples")
        features = stage(discover_features(labelled, fields), "features")
        vectors = stage(vectorize(labelled, fields, features), "vectors")
        pipeline = PipelineModel(fit_fn(vectors))
        is_rare = F.col("is_rare")
        pipeline.save(f"{staging_dir}/pipeline")
        predictions = pipeline.transform(vectors)
        if not features.filter(is_rare).isEmpty() and (
            objective := objective_fn(predictions)
        ):
            scale = F.when(is_rare, F.coalesce("effect", F.lit(0.0))).otherwise(
                F.col("scale")
            )
            features = features.join(
                fit_effects(predictions, objective), "column_no", "left"
            )
            features = features.withColumn("scale", scale).drop("effect")
        features.write.parquet(f"{staging_dir}/features")
