"""Weighted source mixing by hash-based sampling, using only DataFrame functions.

Each document has a deterministic sampling hash (``draw``). A source's target is met with full
epochs over the source, plus the documents whose hash is below a threshold. The threshold is found
from word count histograms over hash prefixes: each level refines only the bucket in which the
previous level crossed the target. Documents are never sorted, and are not shuffled as long as the
list of sources can be broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formgrid.llm.rows import temp_column_name
from formgrid.operators.bounded import local_frame, union_all
from formgrid.operators.skew import lookup_join
from formgrid.storage.scratch import stage, staged

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SAMPLE_HASH_BITS = 60
_BITS_PER_LEVEL = 10
_QUOTA_KEY = ["origin", "budget"]


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budgets: Sequence[float],
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to sample for each of the ``budgets``.

    A budget is a fraction of the corpus word count, split across ``source`` values by weight.
    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a list cycled
    over the sources in code point order, nulls last. Each source is capped at ``max_epochs`` epochs,
    and its excess is redistributed to the others. Mixes are nested: the sample for a larger budget
    contains the sample for a smaller one.

    Adds ``budget``, ``size`` in words, ``source_size``, the source's ``target`` and ``copies``.
    A source's sampled word count differs from its target by at most half a document.

    Null is treated as a separate source. Null and empty texts have size 0 and no copies. The
    sampling hash depends only on the seed, id (which may be null) and full text, so results are
    reproducible and duplicate rows are sampled together. Existing columns with the output names are
    overwritten, and an empty table returns no rows.
    """
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if not (weights and budgets) or min(*weight_values, *budgets, max_epochs) < 0:
        raise ValueError("a mix needs weights and budgets, and no negative figure")
    source_key = F.struct(F.col("source").cast("string").alias("name"))
    word_count = _word_count()
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _SAMPLE_HASH_BITS
    )

    doc_stats = docs.select(
        source_key.alias("origin"), sample_hash.alias("draw"), word_count.alias("size")
    )
    with staged(doc_stats, "sizes") as doc_stats:
        sources = doc_stats.groupBy("origin").agg(F.sum("size").alias("source_size"))
        targets = _allocate_budgets(
            _assign_weights(sources, weights), budgets, max_epochs
        )
        quotas = _add_sampling_thresholds(
            doc_stats.filter(F.col("size") > 0), stage(targets, "targets")
        )

    join_key = temp_column_name()
    quota_col = temp_column_name()
    quota = F.col(quota_col)
    quotas = quotas.select(
        F.col("origin").alias(join_key), F.struct("*").alias(quota_col)
    )
    copies = quota["epochs"] + (sample_hash < quota["threshold"]).cast("long")
    return (
        lookup_join(docs.withColumn(join_key, source_key), quotas, [join_key])
        .withColumns({"budget": quota["budget"], "size": word_count})
        .withColumns({name: quota[name] for name in ("source_size", "target")})
        .withColumn(
            "copies", F.when(F.col("text").rlike(WORD_PATTERN), copies).otherwise(0)
        )
        .drop(join_key, quota_col)
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Apply :func:`plan_mix` and return one row per sampled copy, with a 1-based ``epoch``."""
    packed = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    sampled = plan_mix(packed, weights, [budget], max_epochs, seed).filter(
        F.col("copies") > 0
    )
    copies_col = temp_column_name()
    rows = sampled.select("row.*", F.col("copies").alias(copies_col))
    return rows.withColumn("epoch", F.explode(F.sequence(F.lit(1), copies_col))).drop(
        copies_col
    )


def _word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def _assign_weights(
    sources: DataFrame, weights: Mapping | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [({"name": name}, float(weight)) for name, weight in weights.items()]
        weights_df = local_frame(
            sources.sparkSession, rows, "origin struct<name:string>, weight double"
        )
        return sources.join(F.broadcast(weights_df), "origin", "left").fillna(
            {"weight": 0.0}
        )
    source_idx = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("origin.name"))) - 1
    )
    return sources.withColumn(
        "weight", F.lit(list(map(float, weights)))[source_idx % len(weights)]
    )


def _allocate_budgets(
    sources: DataFrame, budgets: Sequence[float], max_epochs: float
) -> DataFrame:
    """Allocate each budget by weighted water-filling, without iterating over capped sources.

    Sources reach their caps in order of cap per unit of weight. Assuming the first few are capped,
    the remaining budget gives a candidate level for the rest. The true level is the highest one.
    """
    weight = F.col("weight")
    source_size = F.col("source_size")
    cap = F.when(weight > 0, source_size * float(max_epochs)).otherwise(0.0)
    budget_window = Window.partitionBy("budget")
    asc_window = budget_window.orderBy(F.try_divide(cap, weight), "origin")
    capped_words = (
        F.sum(cap).over(asc_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    desc_window = budget_window.orderBy(
        F.try_divide(cap, weight).desc(), F.desc("origin")
    )
    remaining_weight = F.sum(weight).over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    level = F.try_divide(
        F.col("budget") * F.sum(source_size).over(budget_window) - capped_words,
        remaining_weight,
    )
    max_level = F.coalesce(F.max("level").over(budget_window), F.lit(0.0))
    return (
        sources.withColumn("budget", F.explode(F.lit(sorted(set(map(float, budgets))))))
        .withColumn("level", level)
        .withColumn("target", F.least(cap, weight * max_level))
        .withColumn(
            "epochs", F.coalesce(F.floor(F.try_divide("target", source_size)), F.lit(0))
        )
        .select(*_QUOTA_KEY, "source_size", "target", "epochs")
    )


def _add_sampling_thresholds(doc_stats: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the hash ``threshold`` that selects documents for each target's final, partial epoch."""
    remaining_words = F.col("target") - F.col("epochs") * F.col("source_size")
    pending = targets.withColumns(
        {"prefix": F.lit(0).cast("long"), "wanted": remaining_words}
    )
    resolved = [
        targets.filter(F.col("source_size") == 0).withColumn("threshold", F.lit(0))
    ]
    for shift in range(_SAMPLE_HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        boundary_buckets = stage(
            _find_boundary_buckets(doc_stats, pending, shift), "thresholds"
        )
        has_single_hash = F.col("lowest") == F.col("highest")
        round_up = (2 * F.col("wanted") > F.col("words")).cast("long")
        threshold = (F.col("lowest") + round_up).alias("threshold")
        resolved.append(
            boundary_buckets.filter(has_single_hash).select(*targets.columns, threshold)
        )
        pending = boundary_buckets.filter(~has_single_hash).select(*pending.columns)
        if pending.isEmpty():
            break
    return stage(union_all(resolved), "thresholds")


def _find_boundary_buckets(
    doc_stats: DataFrame, pending: DataFrame, shift: int
) -> DataFrame:
    """Split each pending hash range and keep the bucket where the word count crosses the target."""
    parent_prefix = F.shiftright("draw", shift + _BITS_PER_LEVEL)
    histogram = (
        lookup_join(
            doc_stats.withColumn("prefix", parent_prefix), pending, ["origin", "prefix"]
        )
        .withColumn("prefix", F.shiftright("draw", shift))
        .groupBy(*pending.columns)
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
    )
    quota_window = Window.partitionBy(*_QUOTA_KEY)
    preceding_words = F.sum("words").over(quota_window.orderBy("prefix")) - F.col(
        "words"
    )
    return (
        histogram.withColumn(
            "wanted", F.greatest("wanted", F.lit(0.0)) - preceding_words
        )
        .filter(F.col("wanted") >= 0)
        .withColumn("last", F.max("prefix").over(quota_window))
        .filter(F.col("prefix") == F.col("last"))
    )
