from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from formgrid.errors import LimitError
from formgrid.llm import language
from formgrid.llm.language import (
    LanguageModel,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from formgrid.llm.queries import document_languages, read
from formgrid.llm.samples import sample_per_label
from formgrid.operators.bounded import local_frame
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, text string, lang string"

# Synthetic languages with real language codes. Languages in the same family differ by one syllable.
SYLLABLES = {
    "da": "sk en et og til hv æ",
    "nb-NO": "sk en et og til hv kj",
    "es": "de la os ra men to ción",
    "pt": "de la os ra men to ção",
    "gl": "de la os ra men to xa",
    "made-up": "жи ку ла мо",
}


def generate_labelled_docs(seed: int, docs_per_label: int) -> list[tuple]:
    rng = random.Random(seed)
    labels = list(SYLLABLES) * docs_per_label
    return [
        (n, generate_text(rng, 40, SYLLABLES[label]), label)
        for n, label in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_labelled_docs(1, 40)
    rows += [
        rows[0],
        (900, None, "es"),
        (901, "123", "digits"),
        (902, "ab", None),
        (None, "c", "x"),
    ]
    return train_language_model(
        with_conflicting_columns(local_frame(spark, rows, SCHEMA)), 30
    )


def test_trains_pairwise_classifiers_between_and_within_families(model):
    assert model.families == (("da", "nb-NO"), ("es", "gl", "pt"), ("made-up",))
    assert len(model.machines) == 3 + 1 + 3


def test_distinguishes_related_languages_on_unseen_texts(spark, model):
    predictions = identify_languages(
        local_frame(spark, generate_labelled_docs(2, 30), SCHEMA), model
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def reference_ngram_features(text: str) -> dict[int, float]:
    code_points = [ord(char.lower() if char.isalpha() else " ") for char in f" {text} "]
    counts = Counter()
    for before, current, after in zip(code_points, code_points[1:], code_points[2:]):
        ngram_hash = 0
        for code_point in (current, before, after) if current != ord(" ") else ():
            ngram_hash = (
                (ngram_hash ^ ngram_hash >> 15 ^ code_point) * 0x9E3779B1 % 2**32
            )
            counts[ngram_hash >> 16] += 1
    return {column: math.sqrt(n / counts.total()) for column, n in counts.items()}


def reference_prediction(
    model: LanguageModel, classes: list[tuple], features: dict
) -> tuple[tuple, float]:
    def compute_margin(a: tuple, b: tuple) -> float:
        if (a, b) not in model.machines:
            return -compute_margin(b, a)
        return sum(
            features.get(column, 0) * weight
            for column, weight in model.machines[a, b].tolist()
        )

    best = classes[0]
    for candidate in classes[1:]:
        best = candidate if compute_margin(best, candidate) < 0 else best
    margins = [
        compute_margin(best, candidate) for candidate in classes if candidate != best
    ]
    return best, 1 / (1 + math.exp(-4 * min(margins, default=math.inf)))


def test_mixed_language_predictions_match_reference(spark, model):
    rng = random.Random(4)
    syllable_sets = SYLLABLES.values()
    texts = [
        f"{generate_text(rng, 3, a)}, {generate_text(rng, 2, b).title()}"
        for a in syllable_sets
        for b in syllable_sets
    ]
    for row in identify_languages(documents(spark, texts), model).collect():
        features = reference_ngram_features(row.text)
        family, family_score = reference_prediction(model, model.families, features)
        (label,), label_score = reference_prediction(
            model, [(label,) for label in family], features
        )
        assert (row.lang_pred, row.score) == (
            label,
            pytest.approx(family_score * label_score),
        )


def test_tie_on_unseen_features_resolves_to_smallest_label(spark, model):
    predictions_df = identify_languages(documents(spark, ["ψ"]), model)
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("da", 0.25)]


def test_clusters_200_languages_into_families_with_bounded_model_size(spark):
    rng, alphabet, syllables = random.Random(5), "abcdefghijklmnopqrstuvwxyz", {}

    def generate_syllables(n: int) -> str:
        return " ".join("".join(rng.sample(alphabet, 3)) for _ in range(n))

    for family, shared_syllables in enumerate(generate_syllables(9) for _ in range(40)):
        syllables |= {
            f"l{member}{family:02}_Latn": f"{shared_syllables} {generate_syllables(2)}"
            for member in range(5)
        }
    rows = [
        (n, generate_text(rng, 40, syllables[label]), label)
        for n, label in enumerate([*syllables] * 8)
    ]
    trained_model = train_language_model(
        local_frame(spark, rows[400:], SCHEMA), max_weights=128
    )

    assert len(trained_model.families) == 28 and len(trained_model.machines) < 1200
    assert all(
        len(family) == 5 * len({label[2:] for label in family})
        for family in trained_model.families
    )
    assert max(map(len, trained_model.machines.values())) == 128
    predictions_df = identify_languages(
        local_frame(spark, rows[:400], SCHEMA), trained_model
    )
    assert predictions_df.filter("lang_pred = lang").count() >= 390


def test_raises_when_model_could_exceed_size_limit(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_BYTES", 100_000)
    with pytest.raises(LimitError, match="max_weights"):
        train_language_model(local_frame(spark, generate_labelled_docs(6, 2), SCHEMA))


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(3)
    danish = generate_text(rng, 50, SYLLABLES["da"])
    spanish = generate_text(rng, 200_000, SYLLABLES["es"])
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! \U0001f600\0"),
        (None, danish),
        (4, danish.upper()),
    ]
    rows += [(4, danish.upper()), (5, f"{danish * 50} {spanish}")]
    docs = with_conflicting_columns(documents(spark, rows))

    predictions_df = identify_languages(docs, model)
    results = collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score")
    assert [row[1] for row in results] == ["da", "und", "und", "und", "da", "da", "es"]
    assert [row[2] for row in results[1:6]] == [0, 0, 0, results[0][2], results[0][2]]
    assert_columns_preserved(predictions_df, "score")
    assert collect_sorted_rows(filter_by_language(docs, model), "doc_id") == [
        (None,),
        (4,),
        (4,),
        (5,),
    ]
    assert collect_sorted_rows(filter_by_language(docs, model, ["es"]), "doc_id") == [
        (5,)
    ]
    assert_columns_preserved(filter_by_language(docs, model))


def test_handles_empty_and_single_language_datasets(spark, model):
    empty_df = local_frame(spark, [], SCHEMA)
    single_language_df = local_frame(spark, [(1, "abc", "en")], SCHEMA)
    assert identify_languages(empty_df, model).collect() == []
    for training_df, expected in (
        (empty_df, ("und", 0.0)),
        (single_language_df, ("en", 1.0)),
    ):
        predictions_df = identify_languages(
            single_language_df, train_language_model(training_df)
        )
        assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [expected]


def test_sample_is_capped_per_label_and_weights_sum_to_original_counts(spark):
    docs = documents(spark, [f"text {n}" for n in range(1005)])
    labels = docs.select("doc_id", (F.col("doc_id") < 5).alias("label"))
    sample = sample_per_label(docs, labels, per_label=20)
    totals = sample.groupBy("label").agg(F.count("*"), F.sum("weight"))
    assert collect_sorted_rows(totals) == [(False, 20, 1000.0), (True, 5, 5.0)]


def test_unmatched_labels_do_not_count_towards_sample_size(spark):
    docs = documents(spark, [(100 * n, f"text {n}") for n in range(1000)])
    labels = spark.range(100_000).select(
        F.col("id").alias("doc_id"), F.lit(1).alias("label")
    )
    assert collect_sorted_rows(
        sample_per_label(docs, labels, 1000).groupBy("weight").count()
    ) == [(1.0, 1000)]


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    true_labels = dict(collect_sorted_rows(read(spark, medium_dir), "doc_id", "lang"))
    predictions = document_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
