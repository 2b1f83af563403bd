"""Bounded, deterministic sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formgrid.operators.skew import lookup_join
from formgrid.storage.scratch import stage

# Broadcast up to this many sampled ids to avoid shuffling the texts. Above it, use a regular join.
_MAX_BROADCAST_IDS = 500_000


def held_out(n_folds: int = 5) -> Column:
    """Return whether a document is in the test fold, one of ``n_folds``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(0)


def sample_per_label(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """Sample up to ``per_label`` documents per ``label`` in ``labels`` and return their distinct texts.

    The documents with the smallest ``draw`` (a hash of the id) are selected, and ``place`` is their
    rank by ``draw`` within the label. ``weight`` is the number of labelled documents each represents.
    Null labels, null ids and labels with no matching document are dropped. Null text becomes empty.
    """
    doc_ids = docs.select("doc_id").hint("merge")
    valid_labels = (
        labels.select("doc_id", "label").dropna().join(doc_ids, "doc_id", "left_semi")
    )
    valid_labels = stage(valid_labels.distinct(), "labels")
    label_counts = stage(valid_labels.groupBy("label").count(), "labels")
    uniform_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw", "doc_id"))
    sampled = (
        lookup_join(
            valid_labels.withColumn("draw", uniform_hash), label_counts, ["label"]
        )
        # Pre-filter so that only about twice the sample size is ranked, however common the label is.
        .filter(F.col("draw") * F.col("count") < 2 * per_label + 20)
        .withColumn("place", rank)
        .filter(F.col("place") <= per_label)
        .withColumn("weight", F.greatest(F.col("count") / per_label, F.lit(1.0)))
    )
    sampled = stage(
        sampled.select("doc_id", "label", "draw", "place", "weight"), "labels"
    )
    if sampled.count() <= _MAX_BROADCAST_IDS:
        sampled = F.broadcast(sampled)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        sampled, "doc_id"
    )
    min_aggs = (F.min(name).alias(name) for name in ("draw", "place", "weight"))
    return texts.groupBy("label", "text").agg(*min_aggs)
