"""Importance resampling of a corpus to match a target distribution (Xie et al., 2023).

Word n-grams are hashed into buckets and counted over the full corpus and target. Each bucket gets
the log ratio of its target probability to its corpus probability, and one array of log ratios is
used to weight every text. Adding Gumbel noise and taking the top scores then samples without
replacement in proportion to the weights. Logs are stored as integer thousandths, so sums are
order-independent.

The texts are read twice and never shuffled, and only the sampled documents are sorted.
"""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formgrid.llm.batches import (
    SLICE_BYTES,
    map_text_batches,
    lengths_to_parent_indices,
    slice_by_bytes,
    to_struct_array,
    build_translation_table,
)
from formgrid.llm.rows import (
    KEY,
    join_results,
    rank_to_doc_id,
    key_columns,
    temp_column_name,
    text_bytes,
)
from formgrid.llm.selection import rank_k_smallest
from formgrid.storage.scratch import stage

SCALE = 1000

_TRANSLATION_TABLE = build_translation_table(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Space-joined word n-grams of length 1 to ``longest``, hashed into buckets with CRC-32.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    longest: int = 2
    n_buckets: int = 10_000

    def __post_init__(self):
        if min(self.longest, self.n_buckets) < 1:
            raise ValueError("longest and n_buckets must be at least 1")

    def of(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and buckets of all n-grams for each length, starting from 1."""
        tokenized = [text.translate(_TRANSLATION_TABLE).split() for text in texts]
        words = [word for text_words in tokenized for word in text_words]
        text_indices = lengths_to_parent_indices(list(map(len, tokenized)))
        checksums = repeat(0)
        for offset in range(self.longest):
            # Compute each n-gram's checksum incrementally from that of its (n-1)-gram prefix.
            checksums = list(map(zlib.crc32, words[offset:], checksums))
            in_same_text = text_indices[offset:] == text_indices[: len(checksums)]
            yield text_indices[offset:][in_same_text], np.array(checksums, np.int64)[
                in_same_text
            ] % self.n_buckets
            checksums = map(zlib.crc32, repeat(b" "), checksums)


def count_buckets(
    docs: DataFrame, features: HashedNgramFeatures = HashedNgramFeatures()
) -> np.ndarray:
    """Count the features in each hash bucket across the ``text`` column."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.n_buckets, np.int64)
        for batch in batches:
            for batch_slice in slice_by_bytes(batch[0], SLICE_BYTES):
                for _, buckets in features.of(batch[0][batch_slice].to_pylist()):
                    counts += np.bincount(buckets, minlength=len(counts))
        yield pa.record_batch({"bucket": np.arange(len(counts)), "n": counts}).filter(
            counts > 0
        )

    partial_counts_df = docs.select(text_bytes().alias("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    bucket_counts = partial_counts_df.groupBy("bucket").sum("n").toArrow()
    totals = np.zeros(features.n_buckets, np.int64)
    totals[bucket_counts[0].to_numpy()] = bucket_counts[1].to_numpy()
    return totals


def estimate_log_ratios(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> np.ndarray:
    """Return each bucket's target-to-corpus log ratio with add-one smoothing, scaled and floored."""
    corpus_counts, target_counts = (
        count_buckets(df, features) + 1.0 for df in (docs, target)
    )
    return np.floor(
        SCALE
        * np.log(
            target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
        )
    ).astype(np.int64)


def sample_by_importance(
    docs: DataFrame,
    target: DataFrame,
    fraction: float = 0.25,
    min_words: int = 20,
    seed: int = 7,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank`` and ``n_words`` per row.

    The weight is the mean log ratio of the whole text's features, rounded down. The score adds noise
    that depends only on ``seed`` and the id. Among rows with at least ``min_words`` words, the
    top-scoring ``fraction`` (rounded down) is sampled and ranked from 1. Other rows have a null rank.

    Ties are broken by the smaller id, then by a hash of the text. A null id sorts last and gets the
    same noise as an empty id. Null and empty texts have no features and a weight of 0, including in
    the target, and an empty target is treated as uniform. Duplicate rows all count and get
    consecutive ranks. Other columns are ignored, and empty input returns no rows.
    """
    ranked_df = _score_and_rank(docs, target, fraction, min_words, seed, features)
    output_cols = (
        "n_features",
        "weight",
        "score",
        F.col("place").alias("rank"),
        "n_words",
    )
    return ranked_df.select(rank_to_doc_id("rank").alias("doc_id"), *output_cols)


def resample(
    docs: DataFrame,
    target: DataFrame,
    fraction: float = 0.25,
    min_words: int = 20,
    seed: int = 7,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Return the documents selected by :func:`sample_by_importance`, with their columns and ``rank``.

    Duplicate rows are selected together and share their minimum rank.
    """
    sampled_df = _score_and_rank(
        docs, target, fraction, min_words, seed, features
    ).filter(F.isnotnull("place"))
    result_col = temp_column_name()
    ranked_df = join_results(
        docs, sampled_df.groupBy(*KEY).agg(F.min("place").alias("place")), result_col
    )
    return (
        ranked_df.filter(F.isnotnull(result_col))
        .withColumn("rank", F.col(result_col)["place"])
        .drop(result_col)
    )


def _score_and_rank(
    docs: DataFrame,
    target: DataFrame,
    fraction: float,
    min_words: int,
    seed: int,
    features: HashedNgramFeatures,
) -> DataFrame:
    if not 0 <= fraction <= 1:
        raise ValueError("share must lie between 0 and 1")
    compute_weights = partial(
        _compute_importance_weights,
        features,
        estimate_log_ratios(docs, target, features),
    )
    stats = map_text_batches(
        compute_weights, "n_words long, n_features long, weight long"
    ).alias("figures")
    weighted_df = docs.select(*key_columns(), stats, _gumbel_noise(seed).alias("noise"))
    score = (F.col("figures.weight") + F.col("noise")).alias("score")
    scored_df = stage(weighted_df.select(*KEY, "figures.*", score), "scores")

    is_eligible = F.col("n_words") >= min_words
    eligible_df = scored_df.filter(is_eligible).withColumn("deficit", -F.col("score"))
    k = math.floor(Fraction(fraction).limit_denominator(10**9) * eligible_df.count())
    ranked_df = rank_k_smallest(eligible_df, ["deficit", *KEY], k, "place")
    return ranked_df.unionByName(
        scored_df.filter(~is_eligible), allowMissingColumns=True
    )


def _gumbel_noise(seed: int) -> Column:
    hash_input = F.concat(
        F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    )
    hash_value = F.conv(F.substring(F.sha2(hash_input, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-SCALE * F.log(-F.log((hash_value + 0.5) / 2.0**32)))


def _compute_importance_weights(
    features: HashedNgramFeatures, log_ratios: np.ndarray, texts: list[bytes]
) -> pa.Array:
    counts = []
    totals = np.zeros(len(texts), np.int64)
    for text_indices, buckets in features.of(texts):
        counts.append(np.bincount(text_indices, minlength=len(texts)))
        np.add.at(totals, text_indices, log_ratios[buckets])
    n_features = sum(counts)
    return to_struct_array(
        n_words=counts[0], n_features=n_features, weight=totals // n_features.clip(1)
    )
