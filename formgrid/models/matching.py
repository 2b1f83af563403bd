"""Schema matching: find equivalent variables that are named differently across sources."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formgrid.functions.conditions import all_matching_labels
from formgrid.functions.text import normalize_text
from formgrid.functions.values import parse_amount, parse_date
from formgrid.models.features import signed_log
from formgrid.operators.bounded import union_all
from formgrid.operators.cells import filled
from formgrid.operators.skew import lookup_join
from formgrid.storage.scratch import stage

FACET_WEIGHTS = {"value": 0.65, "name": 0.2, "group": 0.15}

# Pseudo-count of non-matching rows, which down-weights variables with few observations.
_SMOOTHING = 10

# Scores equal to this many decimal places are tied. Ties go to the name that sorts first.
_TIE_DIGITS = 9

_SCORE_COLUMNS = ["score", *(f"{facet}_score" for facet in FACET_WEIGHTS)]
_TRAIT = ["facet", "trait"]
_PAIR = ["variable", "match"]

# Number of buckets used to order traits by rarity.
_N_BANDS = 32


def match_variables(facts: DataFrame, min_score: float = 0.45) -> DataFrame:
    """Find each variable's most similar ``match`` in every source that lacks the variable.

    Variables that co-occur in any source are distinct fields and never match. Only pairs sharing a
    sufficiently rare trait are compared; this pruning never drops a pair that meets ``min_score``.
    """
    if min_score <= 0:
        raise ValueError("min_score must be above 0")
    usage_counts = facts.groupBy("source", "group_name", "variable").agg(
        F.count("*").alias("n")
    )
    usage_counts = stage(usage_counts, "uses")
    profiles = stage(variable_profiles(facts, usage_counts), "profiles")
    variable_sources = usage_counts.groupBy("variable").agg(
        F.collect_set("source").alias("sources")
    )
    disjoint_pairs = (
        _candidate_pairs(profiles, min_score)
        .join(variable_sources.toDF("variable", "own_sources"), "variable")
        .join(variable_sources.toDF("match", "sources"), "match")
        .filter(~F.arrays_overlap("own_sources", "sources"))
    )
    facet_scores = (
        F.sum(
            F.when(
                F.col("facet") == facet, F.col("weight") * F.col("theirs")
            ).otherwise(0.0)
        )
        for facet in FACET_WEIGHTS
    )
    total_score = sum(
        weight * F.col(f"{facet}_score") for facet, weight in FACET_WEIGHTS.items()
    )
    weights = profiles.select("variable", *_TRAIT, "weight")
    sort_key = F.struct(-F.round("score", _TIE_DIGITS), "match")
    return (
        lookup_join(weights, disjoint_pairs.drop("own_sources"), ["variable"])
        .join(weights.toDF("match", *_TRAIT, "theirs"), ["match", *_TRAIT])
        .groupBy(*_PAIR, "sources")
        .agg(
            *(
                score.alias(name)
                for score, name in zip(facet_scores, _SCORE_COLUMNS[1:])
            )
        )
        .withColumn("score", total_score)
        .filter(F.col("score") >= min_score)
        .withColumn("source", F.explode("sources"))
        .groupBy("variable", "source")
        .agg(F.min_by(F.struct("match", *_SCORE_COLUMNS), sort_key).alias("best"))
        .select("variable", "source", "best.*")
        .withColumns({name: F.round(name, 6) for name in _SCORE_COLUMNS})
    )


def variable_profiles(facts: DataFrame, usage_counts: DataFrame) -> DataFrame:
    """Compute the ``weight`` and ``rarity`` of each trait that a variable shares with another.

    ``usage_counts`` holds fact counts by source, group and variable. Per facet, the dot product of
    two profiles is in [0, 1]. Weighting is IDF-style: a trait as rare as one variable per source
    gets full weight, while a trait common to many variables, such as yes or no, gets very little.
    """
    n_variables, n_sources = usage_counts.agg(
        *map(F.count_distinct, ("variable", "source"))
    ).first()
    trait_counts = union_all(
        [_value_traits(facts), _name_traits(usage_counts), _group_traits(usage_counts)]
    )
    trait_counts = stage(trait_counts, "traits")
    totals = trait_counts.groupBy("variable", "facet").agg(F.sum("n").alias("total"))
    with_totals = lookup_join(trait_counts, totals, ["variable", "facet"])
    frequency = F.col("n") / F.col("total")
    effective_variables = (
        F.pow(F.sum(frequency), 2) / F.sum(F.pow(frequency, 2))
    ).alias("spread")
    trait_stats = with_totals.groupBy(*_TRAIT).agg(
        effective_variables, F.count("*").alias("n_holders")
    )
    shared_traits = stage(trait_stats.filter(F.col("n_holders") > 1), "traits")
    max_idf = math.log1p(max(1, n_variables) / max(1, n_sources))
    rarity = F.least(F.log1p(n_variables / F.col("spread")) / max_idf, F.lit(1.0))
    tf_weight = F.sqrt(F.col("n") / (F.col("total") + _SMOOTHING))
    return lookup_join(with_totals, shared_traits, _TRAIT).select(
        "variable",
        *_TRAIT,
        (tf_weight * rarity).alias("weight"),
        rarity.alias("rarity"),
    )


def _candidate_pairs(profiles: DataFrame, min_score: float) -> DataFrame:
    """Use prefix filtering to generate the pairs that could meet ``min_score``, in both orders.

    A trait's ``reach`` is the L2 norm of its variable's profile, excluding rarer traits. By the
    Cauchy-Schwarz inequality, a score is at most the product of both norms at the rarest shared
    trait. The norms at common traits are small, so those traits generate no candidates.
    """
    facet_weights = F.create_map(
        *(F.lit(item) for pair in FACET_WEIGHTS.items() for item in pair)
    )
    squared_norm = F.sum(facet_weights[F.col("facet")] * F.pow("weight", 2)).alias(
        "mass"
    )
    cumulative_norm = F.sqrt(
        F.sum("mass").over(Window.partitionBy("variable").orderBy("band"))
    )
    banded = profiles.withColumn("band", F.floor(F.col("rarity") * _N_BANDS))
    norms = (
        banded.groupBy("variable", "band")
        .agg(squared_norm)
        .withColumn("reach", cumulative_norm)
    )

    threshold = min_score * (1 - 10**-_TIE_DIGITS)
    prefixes = lookup_join(
        banded, norms.filter(F.col("reach") >= threshold), ["variable", "band"]
    )
    prefixes = prefixes.select("variable", *_TRAIT, "reach")
    high_norm = prefixes.filter(F.col("reach") >= math.sqrt(threshold)).toDF(
        "match", *_TRAIT, "theirs"
    )
    pairs = prefixes.join(high_norm, _TRAIT).filter(
        F.col("reach") * F.col("theirs") >= threshold
    )
    reversed_pair = F.struct(
        F.col("match").alias("variable"), F.col("variable").alias("match")
    )
    return pairs.select(F.inline(F.array(F.struct(*_PAIR), reversed_pair))).distinct()


def _count_traits(df: DataFrame, facet: str, trait: Column) -> DataFrame:
    traits = df.select(
        "variable", F.lit(facet).alias("facet"), trait.alias("trait"), "n"
    )
    return traits.groupBy("variable", "facet", "trait").agg(F.sum("n").alias("n"))


def _value_traits(facts: DataFrame) -> DataFrame:
    """Count value traits, bucketing numbers by magnitude and dates by five-year period.

    Other text is counted by format on its first occurrence and by content on each repeat, so
    identifiers match on format and categorical fields of any cardinality match on their values.
    """
    value_counts = filled(facts).groupBy("variable", "value").count()
    value, count = F.col("value"), F.col("count")
    char_classes = {
        "letter": r"\p{L}",
        "digit": "[0-9]",
        "space": " ",
        "mark": r"[^\p{L}0-9 ]",
    }
    shape = F.concat_ws(
        "+",
        all_matching_labels(
            {name: value.rlike(regex) for name, regex in char_classes.items()}
        ),
    )
    quantity = F.coalesce(
        F.concat(F.lit("number "), shape, F.floor(signed_log(parse_amount(value)) * 2)),
        F.concat(F.lit("date "), F.floor(F.year(parse_date(value)) / 5)),
    )
    text_format = F.concat(F.lit("text "), shape, F.floor(F.log2(F.length(value)) * 2))
    category = F.concat(F.lit("choice "), F.sha2(normalize_text(value), 256))
    trait_structs = (
        F.struct(F.coalesce("quantity", trait).alias("trait"), n.alias("n"))
        for trait, n in ((text_format, F.lit(1).cast("long")), (category, count - 1))
    )
    traits = value_counts.withColumn("quantity", quantity).select(
        "variable", F.inline(F.array(*trait_structs))
    )
    return _count_traits(traits.filter(F.col("n") > 0), "value", F.col("trait"))


def _name_traits(usage_counts: DataFrame) -> DataFrame:
    padded = F.concat(F.lit("  "), normalize_text("variable"), F.lit(" "))
    trigram_start = F.explode(F.sequence(F.lit(1), F.length(padded) - 2))
    return _count_traits(
        usage_counts.withColumn("at", trigram_start),
        "name",
        padded.substr(F.col("at"), F.lit(3)),
    )


def _group_traits(usage_counts: DataFrame) -> DataFrame:
    return _count_traits(usage_counts, "group", normalize_text("group_name"))
