"""Toxicity scoring with gradient-boosted trees on dense features and isotonic calibration.

The features count terms from a lexicon that is itself learned from the labels. A training text would
score far too high under a lexicon it contributed to. To avoid this target leakage, the sample is split
into folds and each is featurized with a lexicon learned from the others. Likewise, the calibration is
fitted on held-out margins: trees trained on the odd folds score the even folds, and vice versa. Folds
are stratified by label.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formgrid.llm.batches import map_text_batches
from formgrid.llm.rows import temp_column_name
from formgrid.llm.samples import sample_per_label
from formgrid.llm.toxicity_features import Lexicon, distinct_terms, feature_lists
from formgrid.operators.bounded import union_all
from formgrid.storage.scratch import staged

N_FOLDS = 5
THRESHOLD = 0.5

# Minimum number of toxic texts containing a term, and standard errors subtracted from its weight.
_MIN_TOXIC_TEXTS, _CAUTION = 3, 1.5

# Weights are quantized to this step, so their sums are exact regardless of batching.
_WEIGHT_STEP = 1 / 64

_EXAMPLES_PER_TASK = 100_000


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity model. If either class has no examples, only ``prior`` (the toxic rate) is set."""

    prior: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    per_label: int = 10_000,
    n_trees: int = 20,
    depth: int = 3,
) -> ToxicityModel:
    """Train a model of ``labels.toxic`` (0 or 1) on up to ``per_label`` full texts per class.

    The sample is reweighted to the original class distribution. Invalid or null labels, null ids and
    labels without a matching document are ignored, and duplicates count once. A text with both labels
    counts once for each. A class with a single example cannot be cross-validated and results in
    constant scores.
    """
    int_labels = labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
    sample = sample_per_label(
        docs, int_labels.filter(F.col("label").isin(0, 1)), per_label
    )
    fold = (F.col("place") + F.col("label")) % N_FOLDS
    with staged(sample.withColumn("fold", fold), "examples") as sample:
        fold_stats = (
            sample.groupBy("fold", "label").agg(F.count("*"), F.sum("weight")).collect()
        )
        example_counts = Counter({(fold, label): n for fold, label, n, _ in fold_stats})
        prior = sum(row[3] for row in fold_stats if row.label) / (
            sum(row[3] for row in fold_stats) or 1
        )
        if prior in (0, 1):
            return ToxicityModel(prior)
        *out_of_fold_lexicons, lexicon = _learn_lexicons(sample, example_counts)
        featurized = union_all(
            sample.filter(F.col("fold") == fold)
            .withColumn("features", _feature_vector(fold_lexicon))
            .drop("text")
            for fold, fold_lexicon in enumerate(out_of_fold_lexicons)
        )
        with staged(featurized, "examples") as examples:
            return ToxicityModel(
                prior, lexicon, *_fit(examples, example_counts, n_trees, depth)
            )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic, and ``predicted``, 1 if score >= 0.5.

    Null and empty texts are scored as texts without words. See :mod:`formgrid.llm` for the handling
    of null ids, duplicate rows, column name conflicts and empty tables.
    """
    features_col = temp_column_name()
    margin_col = temp_column_name()
    probability_col = temp_column_name()
    if model.trees is None:
        scored = docs.withColumn(probability_col, F.lit(float(model.prior)))
    else:
        featurized = docs.withColumn(features_col, _feature_vector(model.lexicon))
        param_map = {
            model.calibration.featuresCol: margin_col,
            model.calibration.predictionCol: probability_col,
        }
        scored = model.calibration.transform(
            _with_margin(featurized, model.trees, features_col, margin_col), param_map
        )
    output_columns = {
        "score": F.col(probability_col),
        "predicted": (F.col(probability_col) >= THRESHOLD).cast("int"),
    }
    return scored.withColumns(output_columns).drop(
        features_col, margin_col, probability_col
    )


def _feature_vector(lexicon: Lexicon) -> Column:
    return array_to_vector(
        map_text_batches(partial(feature_lists, lexicon), "array<double>")
    )


def _learn_lexicons(sample: DataFrame, example_counts: Counter) -> list[Lexicon]:
    """Return an out-of-fold lexicon for each fold, followed by the lexicon learned from all folds.

    A term's weight is a lower confidence bound on the log ratio of its frequency in toxic and
    non-toxic texts. Lexicon size is bounded by the sample, since a term must occur in several of its
    toxic texts.
    """
    fold_label_pairs = [(fold, label) for fold in range(N_FOLDS) for label in (0, 1)]
    count_exprs = (
        F.count_if((F.col("fold") == fold) & (F.col("label") == label)).alias(
            f"n_{fold}_{label}"
        )
        for fold, label in fold_label_pairs
    )
    terms = F.explode_outer(map_text_batches(distinct_terms, "array<string>")).alias(
        "term"
    )
    term_counts = (
        sample.select("fold", "label", terms).groupBy("term").agg(*count_exprs)
    )

    def compute_weight(held_out_fold: int) -> Column:
        folds = [fold for fold in range(N_FOLDS) if fold != held_out_fold]
        clean_freq, toxic_freq = (
            sum(F.col(f"n_{fold}_{label}") for fold in folds) for label in (0, 1)
        )
        n_clean, n_toxic = (
            sum(example_counts[fold, label] for fold in folds) for label in (0, 1)
        )
        log_ratio = F.log(
            (toxic_freq + 0.5) / (n_toxic + 1) * (n_clean + 1) / (clean_freq + 0.5)
        )
        lower_bound = log_ratio - _CAUTION * F.sqrt(
            1 / (toxic_freq + 0.5) + 1 / (clean_freq + 0.5)
        )
        steps = F.when(
            (toxic_freq >= _MIN_TOXIC_TEXTS) & (lower_bound > 0),
            F.floor(lower_bound / _WEIGHT_STEP),
        )
        return steps.otherwise(0) * _WEIGHT_STEP

    term_weights = term_counts.select(
        "term", F.array(*map(compute_weight, range(N_FOLDS + 1))).alias("weights")
    )
    selected_terms = term_weights.filter(
        F.isnotnull("term") & (F.array_max("weights") > 0)
    ).toArrow()
    weight_matrix = (
        selected_terms["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_FOLDS + 1)
    )
    return [
        Lexicon(
            selected_terms["term"].combine_chunks().filter(weights > 0),
            weights[weights > 0],
        )
        for weights in weight_matrix.T
    ]


def _fit(
    examples: DataFrame, example_counts: Counter, n_trees: int, depth: int
) -> tuple[GBTClassificationModel, IsotonicRegressionModel]:
    examples = examples.coalesce(example_counts.total() // _EXAMPLES_PER_TASK + 1)
    examples = examples.sortWithinPartitions("draw", "label")
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=depth, maxBins=128, stepSize=0.2, seed=0
    )
    fit_trees = classifier.setWeightCol("weight").fit
    splits = [examples.filter(F.col("fold") % 2 == parity) for parity in (0, 1)]
    margins = union_all(
        _with_margin(holdout_df, fit_trees(train_df), "features", "margin")
        for holdout_df, train_df in (splits, splits[::-1])
    )
    return fit_trees(examples), IsotonicRegression(
        featuresCol="margin", weightCol="weight"
    ).fit(margins)


def _with_margin(
    df: DataFrame, model: GBTClassificationModel, features_col: str, margin_col: str
) -> DataFrame:
    disabled_outputs = dict.fromkeys([model.probabilityCol, model.predictionCol], "")
    raw_predictions = model.transform(
        df,
        {model.featuresCol: features_col, model.rawPredictionCol: margin_col}
        | disabled_outputs,
    )
    return raw_predictions.withColumn(margin_col, vector_to_array(margin_col)[1])
