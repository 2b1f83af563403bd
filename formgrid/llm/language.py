"""Two-stage language identification: predict the family, then the language within it.

Families are learned by clustering the languages' mean n-gram profiles. Both stages use one-vs-one
linear support vector machines (SVMs) over hashed character n-grams. An SVM for two related languages
is trained on only those two, so its weights focus on what distinguishes them. Each SVM is trained in
its own task and pruned to its largest weights: 200 languages need about 1,100 SVMs, or 27 MB.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formgrid.errors import LimitError
from formgrid.llm.batches import (
    SPACE,
    to_list_array,
    map_text_batches,
    lengths_to_parent_indices,
    find_run_starts,
    to_struct_array,
)
from formgrid.llm.rows import derive_columns
from formgrid.llm.samples import sample_per_label
from formgrid.operators.bounded import collect_bounded, local_frame
from formgrid.session import get_shuffle_partitions
from formgrid.storage.scratch import staged

UNDETERMINED = "und"
LETTER = r"\p{L}"
MAX_LANGUAGES = 2000
MAX_MODEL_BYTES = 128 << 20

_FEATURE_BITS, _PROFILE_BITS = 16, 12
_WEIGHT_DTYPE = np.dtype([("column", "<u2"), ("value", "<f4")])
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# The SVM penalty for margin violations (C) and the stopping criteria for training.
_PENALTY, _TOLERANCE, _MAX_EPOCHS = 10.0, 0.05, 50

# Confidence is a logistic function of the margin: 0.5 on the boundary and 0.98 at a margin of 1.
_STEEPNESS = 4.0


class _SparseFeatures(NamedTuple):
    """A sparse matrix in COO format with one row per text, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """The learned language families, and an SVM for each pair from :func:`_list_one_vs_one_pairs`."""

    families: tuple[tuple[str, ...], ...]
    machines: Mapping[tuple[tuple[str, ...], tuple[str, ...]], np.ndarray]

    def predict(self, texts: list[bytes]) -> pa.Array:
        """Return the predicted language and confidence score for each text."""
        features = _extract_char_ngrams(texts)
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            family_pred, family_scores = self._play(self.families, features, len(texts))
            for family_index, members in enumerate(self.families):
                in_family = family_pred[features.rows] == family_index
                family_features = _SparseFeatures(
                    *(field[in_family] for field in features)
                )
                member_pred, member_scores = self._play(
                    [(name,) for name in members], family_features, len(texts)
                )
                rows = family_features.rows[find_run_starts(family_features.rows)]
                languages[rows] = np.array(members, object)[member_pred[rows]]
                scores[rows] = (family_scores * member_scores)[rows]
        return to_struct_array(lang_pred=pa.array(languages, pa.string()), score=scores)

    def _play(
        self,
        classes: Sequence[tuple[str, ...]],
        features: _SparseFeatures,
        n_texts: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's class, chosen by sequential elimination, and its lowest pairwise confidence.

        This decision DAG evaluates two SVMs per class rather than one per pair (Platt et al., 2000).
        """

        def compute_margins(candidate: int) -> np.ndarray:
            current_classes, weight_rows = np.unique(predicted, return_inverse=True)
            weights = np.zeros((len(current_classes), 1 << _FEATURE_BITS), np.float32)
            for row, current in zip(weights, current_classes):
                if current != candidate:
                    svm = self.machines[
                        classes[min(current, candidate)],
                        classes[max(current, candidate)],
                    ]
                    row[svm["column"]] = svm["value"] * (
                        1 if current < candidate else -1
                    )
            flat_indices = (weight_rows << _FEATURE_BITS)[
                features.rows
            ] | features.columns
            margins = np.bincount(
                features.rows, weights.take(flat_indices) * features.values, n_texts
            )
            return np.where(predicted == candidate, np.inf, margins)

        predicted = np.zeros(n_texts, np.intp)
        for candidate in range(1, len(classes)):
            predicted[compute_margins(candidate) < 0] = candidate
        min_margins = np.min(
            [compute_margins(candidate) for candidate in range(len(classes))], axis=0
        )
        return predicted, (1 + np.tanh(_STEEPNESS * min_margins / 2)) / 2


def train_language_model(
    docs: DataFrame, per_language: int = 1000, max_weights: int = 4096
) -> LanguageModel:
    """Train a model to predict ``lang`` from the full text of up to ``per_language`` documents per label.

    Labels can be arbitrary strings. Each SVM keeps up to ``max_weights`` weights of 6 bytes, and a
    model that could exceed :data:`MAX_MODEL_BYTES` is rejected before any SVM is trained.
    Rows with a null id, a null label or no letters are ignored, and duplicates count once.
    """
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    ngrams = map_text_batches(
        _build_ngram_lists, "array<struct<column: int, value: float>>"
    ).alias("grams")
    sample = sample_per_label(docs, labels, per_language).filter(
        F.col("text").rlike(LETTER)
    )
    with staged(sample.select("label", "draw", ngrams), "examples") as examples:
        profiles = examples.groupBy("label").applyInArrow(
            _compute_language_profile, "label string, profile binary"
        )
        families = _cluster_languages(
            dict(sorted(collect_bounded(profiles, MAX_LANGUAGES, "languages")))
        )
        class_pairs = _list_one_vs_one_pairs(families)
        if len(class_pairs) * max_weights * _WEIGHT_DTYPE.itemsize > MAX_MODEL_BYTES:
            raise LimitError(
                f"{len(class_pairs):,} machines are too large a model; lower max_weights"
            )
        assignments = [
            (label, pair_index, sign)
            for pair_index, pair in enumerate(class_pairs)
            for sign, class_labels in zip((1, -1), pair)
            for label in class_labels
        ]
        assignments = local_frame(
            docs.sparkSession, assignments, "label string, contest int, sign int"
        )
        rank_in_class = F.row_number().over(
            Window.partitionBy("contest", "sign").orderBy("turn", "label")
        )
        rank_in_label = F.rank().over(Window.partitionBy("label").orderBy("draw"))
        selected_examples = (
            examples.select("label", "draw", rank_in_label.alias("turn"))
            .join(F.broadcast(assignments), "label")
            # Sample a family's languages round-robin, so an SVM's input does not grow with family size.
            .withColumn("place", rank_in_class)
            .filter(F.col("place") <= per_language)
        )
        # This join replicates examples, so the partition count cannot be based on input size.
        n_partitions = min(
            len(class_pairs) + 1, get_shuffle_partitions(docs.sparkSession)
        )
        pair_examples = examples.join(selected_examples, ["label", "draw"]).repartition(
            n_partitions, "contest"
        )
        fitted = pair_examples.groupBy("contest").applyInArrow(
            lambda group: _fit_svm(group, max_weights), "contest int, weights binary"
        )
        svms = {
            class_pairs[i]: np.frombuffer(weights, _WEIGHT_DTYPE)
            for i, weights in fitted.collect()
        }
    return LanguageModel(families, svms)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based only on the full text.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model
    has no languages. Pairwise ties go to the smallest label, with confidence 0.5. Null ids,
    duplicate rows, column name conflicts and empty tables follow the rules in :mod:`formgrid.llm`.
    """
    prediction = map_text_batches(model.predict, "lang_pred string, score double")
    return derive_columns(
        docs,
        prediction,
        lambda result: {name: result[name] for name in ("lang_pred", "score")},
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep documents in a ``wanted`` language (default: any learned) that score at least ``min_score``.

    The schema is unchanged. Texts that :func:`identify_languages` labels ``und`` are always dropped.
    """
    wanted = (
        [name for family in model.families for name in family]
        if wanted is None
        else wanted
    )
    predictions = identify_languages(
        docs.select("text", F.struct("*").alias("row")), model
    )
    is_wanted = F.col("lang_pred").isin(
        [name for name in wanted if name != UNDETERMINED]
    )
    return predictions.filter(is_wanted & (F.col("score") >= min_score)).select("row.*")


def _compute_language_profile(examples: pa.Table) -> pa.Table:
    """Compute a language's mean vector, reduced by signed feature hashing and L2-normalized."""
    columns, values = examples["grams"].combine_chunks().values.flatten()
    signs = np.random.default_rng(0).choice([-1, 1], 1 << _FEATURE_BITS)
    projected = (
        (np.bincount(columns, values, len(signs)) * signs)
        .reshape(-1, 1 << _PROFILE_BITS)
        .sum(0)
    )
    profile = (projected / np.linalg.norm(projected)).astype("<f4").tobytes()
    return examples.select(["label"])[:1].append_column("profile", [[profile]])


def _cluster_languages(profiles: Mapping[str, bytes]) -> tuple[tuple[str, ...], ...]:
    """Cluster languages by average linkage into the number of families that needs the fewest SVMs.

    Family size is capped at twice the average, since a family's SVM count is quadratic in its size.
    """
    families = [[label] for label in profiles]
    n_families = math.ceil((len(families) ** 2 / 2) ** (1 / 3))
    means = np.frombuffer(b"".join(profiles.values()), "<f4").reshape(
        -1, 1 << _PROFILE_BITS
    )
    similarity = means.astype(float) @ means.T
    for _ in range(len(families) - n_families):
        sizes = np.array(list(map(len, families)))
        within_size_limit = np.add.outer(sizes, sizes) <= 2 * math.ceil(
            len(families) / n_families
        )
        can_merge = np.triu(np.outer(sizes, sizes) > 0, 1) & within_size_limit
        a, b = np.unravel_index(
            np.where(can_merge, similarity, -np.inf).argmax(), similarity.shape
        )
        similarity[a] = similarity[:, a] = np.average(
            similarity[[a, b]], axis=0, weights=sizes[[a, b]]
        )
        families[a], families[b] = sorted(families[a] + families[b]), []
    return tuple(tuple(members) for members in families if members)


def _list_one_vs_one_pairs(
    families: tuple[tuple[str, ...], ...],
) -> list[tuple[tuple[str, ...], ...]]:
    """List all pairs of families and all pairs of languages within each family."""
    language_pairs = [
        ((a,), (b,)) for members in families for a, b in combinations(members, 2)
    ]
    return [*combinations(families, 2), *language_pairs]


def _extract_char_ngrams(texts: list[bytes]) -> _SparseFeatures:
    """Encode each text as a unit vector: square roots of its hashed 1- to 3-gram relative frequencies.

    Letters are lowercased, and all other characters are treated as spaces.
    """
    decoded = [text.decode(errors="replace") for text in texts]
    code_points = np.frombuffer(
        " ".join(["", *decoded, " "]).encode("utf-32-le"), "<u4"
    )
    letters = _build_letter_table(code_points.max()).take(code_points)
    positions = np.flatnonzero(letters[1:-1] != SPACE)
    text_indices = (
        lengths_to_parent_indices([len(text) + 1 for text in decoded])
        .astype(np.uint32)
        .take(positions)
    )

    keys, hashes = [], np.uint32(0)
    for shifted_letters in (letters[1:], letters, letters[2:]):
        hashes = (
            hashes ^ hashes >> 15 ^ shifted_letters.take(positions)
        ) * _HASH_MULTIPLIER
        keys.append(text_indices << _FEATURE_BITS | hashes >> 32 - _FEATURE_BITS)
    keys = np.sort(np.concatenate(keys))
    run_starts = find_run_starts(keys)
    rows, columns = np.divmod(keys[run_starts].astype(np.intp), 1 << _FEATURE_BITS)
    counts = np.diff(run_starts, append=len(keys))
    return _SparseFeatures(
        rows, columns, np.sqrt(counts / np.bincount(rows, counts)[rows])
    )


def _build_letter_table(max_code_point: int) -> np.ndarray:
    table = np.arange(max_code_point + 1, dtype=np.uint32)
    is_letter = np.char.isalpha(table.view("U1"))
    uppercase = table[np.char.isupper(table.view("U1"))]
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return np.where(is_letter, table, np.uint32(SPACE))


def _build_ngram_lists(texts: list[bytes]) -> pa.Array:
    rows, columns, values = _extract_char_ngrams(texts)
    ngrams = to_struct_array(
        column=columns.astype(np.int32), value=values.astype(np.float32)
    )
    return to_list_array(ngrams, rows, len(texts))


def _fit_svm(examples: pa.Table, max_weights: int) -> pa.Table:
    """Fit an SVM on all n-grams, then refit on the top ``max_weights`` by magnitude if it has more."""
    examples = examples.sort_by([("place", "ascending"), ("sign", "ascending")])
    ngrams = examples["grams"].combine_chunks()
    columns, values = (field.to_numpy() for field in ngrams.values.flatten())
    signed_examples = [
        (columns[start:end].astype(np.intp), sign * values[start:end].astype(float))
        for sign, (start, end) in zip(
            examples["sign"].to_numpy(), pairwise(ngrams.offsets.to_numpy())
        )
    ]
    weights = _run_coordinate_descent(signed_examples)
    if np.count_nonzero(weights) > max_weights:
        is_selected = np.zeros(len(weights), bool)
        is_selected[np.argsort(-np.abs(weights), kind="stable")[:max_weights]] = True
        weights = _run_coordinate_descent(
            [
                (indices[is_selected[indices]], vector[is_selected[indices]])
                for indices, vector in signed_examples
            ]
        )
    svm = np.rec.fromarrays(
        [np.flatnonzero(weights), weights[weights != 0]], _WEIGHT_DTYPE
    )
    return examples.select(["contest"])[:1].append_column("weights", [[svm.tobytes()]])


def _run_coordinate_descent(
    signed_examples: list[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Find the weights that minimize hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(1 << _FEATURE_BITS)
    duals = np.zeros(len(signed_examples))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        prev_duals = duals.copy()
        for row in rng.permutation(len(signed_examples)):
            indices, vector = signed_examples[row]
            dual = min(max(duals[row] + 1 - weights[indices] @ vector, 0.0), _PENALTY)
            if dual != duals[row]:
                weights[indices] += (dual - duals[row]) * vector
                duals[row] = dual
        if np.abs(duals - prev_duals).max() < _TOLERANCE:
            break
    return weights
