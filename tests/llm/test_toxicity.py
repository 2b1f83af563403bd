"""Tests for toxicity features and scoring. All abusive text here is synthetic."""

from __future__ import annotations

import random
import string

import numpy as np
import pyarrow as pa
import pytest
import regex

from formgrid.llm.queries import document_toxicity, read
from formgrid.llm.toxicity import score_toxicity, train_toxicity_model
from formgrid.llm.toxicity_features import (
    INSULTS,
    LEETSPEAK_MAP,
    SECOND_PERSON_PRONOUNS,
    Lexicon,
    measure,
)
from formgrid.operators.bounded import local_frame
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

SLURS = ["zorgul", "zorgak", "fleebix"]


def make_labels_df(spark, rows):
    return local_frame(spark, rows, "doc_id long, toxic int")


def generate_labelled_posts(seed: int, n_posts: int) -> tuple[list[str], list[tuple]]:
    """Generate posts and labels. A third contain slurs, and about 80% of those are labelled toxic."""
    rng, texts, labels = random.Random(seed), [], []
    for n in range(n_posts):
        words = generate_text(rng, rng.randint(5, 60)).split() + rng.choices(
            SLURS, k=3 * (n % 3 == 0)
        )
        texts.append(" ".join(rng.sample(words, len(words))))
        labels.append((n, int(n % 3 == 0 and rng.random() < 0.8)))
    return texts, labels


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = generate_labelled_posts(1, 1500)
    labels += [labels[0], (None, 1), (1500, None), (1501, 0), (9999, 1), (2, 7)]
    docs_df = with_conflicting_columns(documents(spark, [*texts, "unlabelled", None]))
    labels_df = with_conflicting_columns(make_labels_df(spark, labels))
    return train_toxicity_model(docs_df, labels_df, per_label=600, n_trees=4, depth=2)


def test_features_match_hand_computed_values():
    lexicon = Lexicon(pa.array(["dolt", "zorg "]), np.array([2.5, 1.5]))
    texts = [
        "You are an IDIOT!! and a d0lt too",
        "zorgul one two three four five",
        "you",
        "",
    ]
    features = {
        name: values.tolist()
        for name, values in measure([t.encode() for t in texts], lexicon).items()
    }
    assert features["words"] == [8, 6, 1, 0]
    assert features["insult_density"] == [1 / 8, 0, 0, 0]
    assert features["whole_word_hits"] == features["grade_2_hits"] == [1, 0, 0, 0]
    assert features["strongest_passage"] == [2.5, 1.5, 0, 0]
    assert features["second_person_hits"] == [1, 0, 0, 0]
    assert features["second_person_closeness"] == [1 / 4, 0, 0, 0]
    for style in (
        "capitals",
        "exclamation",
        "punctuation_run",
        "obfuscation",
        "obfuscated_abuse",
    ):
        assert features[f"{style}_rate"] == [1 / 8, 0, 0, 0]


def reference_features(text: str, lexicon: dict[str, float]) -> dict[str, float]:
    tokens = text.split()
    translation = str.maketrans(LEETSPEAK_MAP | dict.fromkeys(".-_"))
    normalized = [token.strip(string.punctuation).lower() for token in tokens]
    obfuscated = [
        bool(regex.search(r"\pL[0-9@$*#!]+\pL|(\pL[._-]){3}\pL", word))
        for word in normalized
    ]
    words = [
        word.translate(translation) if is_obfuscated else word
        for word, is_obfuscated in zip(normalized, obfuscated)
    ]
    terms = [[word, *(f"{word[:n]} " for n in (3, 4, 5, 7))] for word in words]
    weights = [max(lexicon.get(term, 0) for term in word_terms) for word_terms in terms]
    abusive = [word in INSULTS or weight > 1 for word, weight in zip(words, weights)]
    pronoun_indices = [
        i for i, word in enumerate(words) if word in SECOND_PERSON_PRONOUNS
    ]
    distances = [
        min((abs(i - j) for j in pronoun_indices), default=99)
        for i in np.flatnonzero(abusive)
    ]

    hits = {f"grade_{n}": sum(weight > n for weight in weights) for n in range(4)}
    hits["insult"] = sum(word in INSULTS for word in words)
    hits["whole_word"] = sum(lexicon.get(word, 0) > 1 for word in words)
    rate_numerators = {f"{name}_density": n for name, n in hits.items()} | {
        "weight_density": sum(weights),
        "second_person_density": len(pronoun_indices),
        "obfuscation_rate": sum(obfuscated),
        "obfuscated_abuse_rate": sum(map(all, zip(obfuscated, abusive))),
    }
    style_patterns = {
        "capitals": r"\p{Lu}{2}",
        "exclamation": "[!?]",
        "punctuation_run": r"\W\W",
    }
    for name, pattern in style_patterns.items():
        rate_numerators[f"{name}_rate"] = sum(
            bool(regex.search(pattern, token)) for token in tokens
        )
    return {
        "words": len(words),
        "strongest_term": max(weights),
        "strongest_passage": max(sum(weights[i : i + 50]) for i in range(len(words))),
        "second_person_hits": sum(dist <= 4 for dist in distances),
        "second_person_closeness": max(
            (1 / (1 + dist) for dist in distances if dist < 50), default=0
        ),
        **{f"{name}_hits": n for name, n in hits.items()},
        **{name: n / len(words) for name, n in rate_numerators.items()},
    }


def test_features_match_reference_implementation():
    rng = random.Random(4)
    weights = {"dolt": 2.5, "zorg ": 1.5, "fle ": 0.5, "fleebix": 3.5}
    extra_tokens = [
        *SLURS,
        "You",
        "toi,",
        "IDIOT!!",
        "1d10t",
        "d0lt?",
        "d.o.l.t",
        "Dolt",
        "fleece",
        "ÉÉ",
    ]
    texts = [
        " ".join(
            rng.choices(
                generate_text(rng, n).split() + extra_tokens, k=rng.randint(1, 200)
            )
        )
        for n in range(150)
    ]
    lexicon = Lexicon(pa.array(list(weights)), np.array(list(weights.values())))
    features = measure([text.encode() for text in texts], lexicon)
    for i, text in enumerate(texts):
        actual = {name: values[i] for name, values in features.items()}
        assert actual == pytest.approx(reference_features(text, weights))


def test_scores_of_unseen_posts_are_calibrated(spark, model):
    scored_rows = score_toxicity(
        documents(spark, generate_labelled_posts(2, 300)[0]), model
    ).collect()
    abusive_scores = [row.score for row in scored_rows if row.doc_id % 3 == 0]
    assert np.mean(abusive_scores) == pytest.approx(0.8, abs=0.1)
    assert np.mean([row.score for row in scored_rows if row.doc_id % 3]) < 0.03
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )


def test_scoring_handles_edge_case_rows(spark, model):
    rng = random.Random(3)
    abusive_text = f"{generate_text(rng, 20)} {' '.join(SLURS)} "
    rows = [
        (1, None),
        (2, ""),
        (3, "\0 ?!"),
        (None, abusive_text),
        (4, abusive_text),
        (4, abusive_text),
    ]
    rows += [(5, f"{generate_text(rng, 30_000)} {abusive_text * 3000}")]
    scored_df = score_toxicity(with_conflicting_columns(documents(spark, rows)), model)
    assert [
        row[1] for row in collect_sorted_rows(scored_df, "doc_id", "predicted")
    ] == [1, 0, 0, 0, 1, 1, 1]
    assert_columns_preserved(scored_df, "score")
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_conflicting_labels_yield_intermediate_score(spark):
    prefixes = "you idiot", "good day", "WELL NOW!"
    texts = [f"{prefix} {suffix}" for prefix in prefixes for suffix in "abcdefghij"]
    labels = [(n, 1) for n in [*range(10), *range(20, 30)]] + [
        (n, 0) for n in range(10, 30)
    ]
    docs_df = documents(spark, texts)
    model = train_toxicity_model(docs_df, make_labels_df(spark, labels), n_trees=3)
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_toxicity(docs_df, model), "doc_id", "score"
        )
    ]
    assert scores[::10] == pytest.approx([1, 0, 0.5], abs=0.15)


@pytest.mark.parametrize(
    "labels, scores", [([], [0, 0]), ([(0, 1)], [1, 1]), ([(0, 1), (1, 0)], [0.5, 0.5])]
)
def test_model_with_few_labels_is_not_calibrated_on_training_data(
    spark, labels, scores
):
    docs_df = documents(spark, ["you idiot", "good morning"])
    model = train_toxicity_model(docs_df, make_labels_df(spark, labels), n_trees=2)
    assert collect_sorted_rows(
        score_toxicity(docs_df, model), "doc_id", "score"
    ) == list(enumerate(scores))


def test_query_meets_f1_threshold_on_held_out_documents(spark, medium_dir):
    labels = dict(
        collect_sorted_rows(read(spark, medium_dir, "labels"), "doc_id", "toxic")
    )
    scored_rows = document_toxicity(spark, medium_dir).collect()
    assert len(scored_rows) == read(spark, medium_dir).count()
    pairs = [
        (r.predicted, labels[r.doc_id])
        for r in scored_rows
        if r.held_out and r.doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    misclassified = pairs.count((0, 1)) + pairs.count((1, 0))
    assert 2 * true_positives / (2 * true_positives + misclassified) >= 0.8
