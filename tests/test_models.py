from __future__ import annotations

import math
import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from formgrid.models.matching import FACET_WEIGHTS, match_variables, variable_profiles
from formgrid.models.segments import segment_codes
from formgrid.operators.facts import report_facts
from formgrid.queries import models
from formgrid.queries.common import WITH_REPORT, read_facts
from formgrid.session import overriding
from tests import datasets
from tests.support import collect_sorted_rows, run_sql, make_tables

OLD = datetime(2022, 6, 30)
NEW = datetime(2022, 7, 1)


def write_application_tables(
    output_dir, records: list[tuple[datetime, str, dict[str, str | None]]]
) -> str:
    """Write input tables from ``(creation_date, status, fields)`` tuples and return their directory."""
    rows_by_table = datasets.make_reportable_records(
        {("A", n): fields for n, (*_, fields) in enumerate(records)}
    )
    rows_by_table["case_records"] = [
        (n, "A", 1, f"R{n}", created_at, status, None, 1)
        for n, (created_at, status, _) in enumerate(records)
    ]
    return datasets.write(output_dir, rows_by_table)


def test_approval_scores_meet_auc_threshold_on_held_out_records(spark, medium_dir):
    scored_pdf = models.status_prediction(spark, medium_dir).toPandas()
    holdout_sql = "FROM case_records WHERE active = 1 AND creation_date >= '2022-07-01'"
    assert len(scored_pdf) == run_sql(holdout_sql, medium_dir).num_rows
    assert scored_pdf["score"].between(0, 1).all()
    approved, rejected = (
        scored_pdf["score"][scored_pdf["label"] == k].to_numpy() for k in (1, 0)
    )
    assert (approved[:, None] > rejected).mean() >= 0.75


def test_approval_scores_avoid_label_leakage_and_handle_edge_case_fields(
    spark, tmp_path
):
    train = [(OLD, "Aprobado", {"check": "ok", "age": "30"})] * 20
    train += [(OLD, "Rechazado", {"check": "failed", "age": "30"})] * 20
    cases = [
        {"check": "ok"},
        {"check": "failed"},
        {"check": None, "age": "1e308", "new": "x"},
        {},
    ]

    def predict_scores(status):
        data_dir = write_application_tables(
            tmp_path / status, train + [(NEW, status, fields) for fields in cases]
        )
        return [
            score
            for _, score in collect_sorted_rows(
                models.status_prediction(spark, data_dir), *columns
            )
        ]

    columns = ("record_id", "score")
    passed, failed, edge_case, empty = predict_scores("Aprobado")
    assert 0 <= failed < edge_case < passed <= 1 and empty == pytest.approx(edge_case)
    assert predict_scores("Rechazado") == pytest.approx(
        [passed, failed, edge_case, empty]
    )


@pytest.mark.parametrize("past", [[], [(OLD, "Aprobado", {"check": "ok"})] * 6])
def test_approval_score_is_constant_without_both_classes(spark, tmp_path, past):
    data_dir = write_application_tables(
        tmp_path, [*past, (NEW, "open", {"check": "ok"}), (NEW, "open", {})]
    )
    (first,), (second,) = collect_sorted_rows(
        models.status_prediction(spark, data_dir), "score"
    )
    assert 0 < first == second < 1


def test_imputation_halves_median_baseline_error_on_held_out_records(spark, medium_dir):
    predictions_pdf = models.numeric_cell_imputation(spark, medium_dir).toPandas()
    assert np.isfinite(predictions_pdf["predicted"]).all()
    labelled_pdf = predictions_pdf.dropna()
    median_abs_error = (
        (labelled_pdf["actual"] - labelled_pdf["predicted"]).abs().median()
    )
    assert len(labelled_pdf) >= 300
    assert (
        median_abs_error
        <= 0.5
        * (labelled_pdf["actual"] - labelled_pdf["actual"].median()).abs().median()
    )


def test_imputation_avoids_target_leakage(spark, tmp_path):
    train = [
        (OLD, "open", {"plan": "p", "sum": f"{n}00,00", "fee": str(n)})
        for n in range(10, 60)
    ]
    cases = [{"fee": "1e300"}, {"fee": "unknown"}, {}]
    holdout = [
        (NEW, "open", {"plan": "p", "sum": "3,000", **fields}) for fields in cases
    ]
    data_dir = write_application_tables(
        tmp_path, [*train, *holdout, (NEW, "open", {"plan": "", "fee": "1"})]
    )
    predictions = collect_sorted_rows(
        models.numeric_cell_imputation(spark, data_dir, target="fee")
    )
    assert [row[2] for row in predictions] == [1e300, None, None]
    assert [*{row[3] for row in predictions}] == [pytest.approx(30, rel=0.1)]


@pytest.mark.parametrize(
    ("fee", "estimate"), [("none", None), ("-7", pytest.approx(-7, rel=0.01))]
)
def test_imputation_with_zero_or_one_training_example(spark, tmp_path, fee, estimate):
    records = [
        (OLD, "open", {"plan": "p", "fee": fee}),
        (NEW, "open", {"plan": "p", "fee": "2"}),
    ]
    predictions_df = models.numeric_cell_imputation(
        spark, write_application_tables(tmp_path, records), target="fee"
    )
    assert collect_sorted_rows(predictions_df) == [("A", 1, 2, estimate)]


def test_imputation_is_finite_without_usable_features(spark, tmp_path):
    train = [(OLD, "open", {"plan": "p", "fee": fee}) for fee in ("1", "1.7e308")]
    data_dir = write_application_tables(
        tmp_path, [*train, (NEW, "open", {"plan": "p"})]
    )
    assert math.isfinite(
        models.numeric_cell_imputation(spark, data_dir, "fee").first().predicted
    )


def test_both_models_learn_rare_feature_among_frequent_noise_features(spark, tmp_path):
    def make_record(created_at, n, flagged):
        noise = {f"q{i}": f"answer {rng.randrange(100)}" for i in range(26)}
        signal = (
            {"flag": "yes", "fee": "9000"}
            if flagged
            else {"fee": str(rng.randint(95, 105))}
        )
        status = "Aprobado" if flagged or n % 5 == 1 else "Rechazado"
        return created_at, status, {"plan": "p", **noise, **signal}

    rng = random.Random(4)
    train = [make_record(OLD, n, flagged=n % 200 == 0) for n in range(4000)]
    data_dir = write_application_tables(
        tmp_path, [*train, make_record(NEW, 0, False), make_record(NEW, 0, True)]
    )
    unflagged, flagged = collect_sorted_rows(models.status_prediction(spark, data_dir))
    assert unflagged[-1] < 0.5 < flagged[-1]
    unflagged, flagged = collect_sorted_rows(
        models.numeric_cell_imputation(spark, data_dir, target="fee")
    )
    assert (unflagged[-1], flagged[-1]) == pytest.approx((100, 9000), rel=0.1)


def test_segments_are_compact_deterministic_and_report_centroid_distance(
    spark, medium_dir, tmp_path
):
    segments_pdf = segment_codes(
        read_facts(spark, medium_dir), f"{tmp_path}/shares"
    ).toPandas()
    segments_pdf = segments_pdf.set_index(["source", "code"]).sort_index()
    cells_pdf = run_sql(f"{WITH_REPORT} FROM cells", medium_dir).to_pandas()
    vectors = pd.crosstab(
        [cells_pdf["source"], cells_pdf["code"]], cells_pdf["variable"]
    ).sort_index()

    centroids = vectors.groupby(segments_pdf["segment"]).transform("mean")
    assert segments_pdf.index.equals(vectors.index) and set(
        segments_pdf["segment"]
    ) <= set(range(6))
    assert np.array_equal(segments_pdf["n_variables"], vectors.sum(axis=1))
    assert np.allclose(
        segments_pdf["distance"], ((vectors - centroids) ** 2).sum(axis=1), 0, 1e-9
    )
    assert (
        segments_pdf["distance"].sum()
        <= 0.7 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()
    )

    shares_pdf = pd.read_parquet(f"{tmp_path}/shares").pivot(
        index="segment", columns="variable"
    )
    assert np.allclose(
        shares_pdf["share"].fillna(0), vectors.groupby(segments_pdf["segment"]).mean()
    )
    with overriding(spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun_rows = collect_sorted_rows(
            models.form_segments(spark, medium_dir), "source", "code", "segment"
        )
    assert rerun_rows == [
        (*key, segment) for key, segment in segments_pdf["segment"].items()
    ]


def test_fewer_patterns_than_segments(spark, example_dir, empty_dir):
    segments = collect_sorted_rows(
        models.form_segments(spark, example_dir), "segment", "distance"
    )
    assert segments == [(0, 0), (1, 0), (2, 0)]
    assert models.form_segments(spark, empty_dir).isEmpty()


def test_variables_are_matched_by_values(spark):
    rng = random.Random(3)
    names_by_source = {
        "A": ("salary", "zip", "pets"),
        "B": ("wage", "postcode", "smoker"),
    }
    fields = {
        (source, n): {
            salary_field: f"{rng.lognormvariate(8, 0.5):.2f}",
            postcode_field: f"{rng.choice('KLMN')}{rng.randrange(100, 999)}",
            **{
                question: rng.choice(["yes", "no"])
                for question in [flag_field, *"abcdefghij"]
            },
            "phone": str(rng.randrange(10**8, 10**9)),
            **({"fax": str(rng.randrange(10**8, 10**9))} if source == "A" else {}),
        }
        for source, (
            salary_field,
            postcode_field,
            flag_field,
        ) in names_by_source.items()
        for n in range(200)
    }
    facts_df = report_facts(
        make_tables(spark, datasets.make_reportable_records(fields))
    )
    matches = collect_sorted_rows(match_variables(facts_df))
    assert [row[:3] for row in matches] == [
        ("postcode", "A", "zip"),
        ("salary", "B", "wage"),
        ("wage", "A", "salary"),
        ("zip", "B", "postcode"),
    ]


def make_renamed_field_facts(spark, n_fields: int, n_records: int, n_choices: int):
    """Generate facts for two sources whose field names differ but end in the same field index."""
    field_id = F.col("id") % n_fields
    source_id = F.floor(F.col("id") / n_fields) % 2
    choice_index = F.pmod(F.xxhash64("id"), F.lit(n_choices))
    return spark.range(n_fields * 2 * n_records).select(
        source_id.cast("string").alias("source"),
        F.concat(F.lit("section "), field_id % 40).alias("group_name"),
        F.concat_ws(" ", F.hex(F.xxhash64(field_id, source_id)), field_id).alias(
            "variable"
        ),
        # Adjacent fields share half of their possible values.
        F.concat(F.lit("place "), field_id * n_choices / 2 + choice_index).alias(
            "value"
        ),
    )


def test_matching_agrees_with_brute_force_reference(spark):
    facts_df = make_renamed_field_facts(spark, n_fields=60, n_records=12, n_choices=8)
    counts_df = facts_df.groupBy("source", "group_name", "variable").agg(
        F.count("*").alias("n")
    )
    profiles_pdf = variable_profiles(facts_df, counts_df).toPandas()
    profiles_pdf["weight"] *= profiles_pdf["facet"].map(FACET_WEIGHTS) ** 0.5
    vectors = profiles_pdf.pivot(
        index="variable", columns=["facet", "trait"], values="weight"
    ).fillna(0)
    scores = vectors @ vectors.T
    sources = pd.Series(dict(collect_sorted_rows(counts_df, "variable", "source")))
    candidate_scores = {name: scores[name][sources != sources[name]] for name in scores}
    min_score = (
        float(
            np.quantile(
                [candidates.max() for candidates in candidate_scores.values()], 0.5
            )
        )
        - 1e-7
    )
    assert collect_sorted_rows(
        match_variables(facts_df, min_score), "variable", "match", "score"
    ) == [
        (name, candidates.idxmax(), pytest.approx(candidates.max(), abs=1e-6))
        for name, candidates in candidate_scores.items()
        if candidates.max() >= min_score
    ]


@pytest.mark.parametrize(
    ("n_fields", "n_records", "n_choices"), [(10_000, 60, 4), (30, 600, 60)]
)
def test_matching_precision_and_recall_on_synthetic_renames(
    spark, n_fields, n_records, n_choices
):
    matches_df = match_variables(
        make_renamed_field_facts(spark, n_fields, n_records, n_choices)
    )
    is_correct = [
        a.split()[1] == b.split()[1]
        for a, b in collect_sorted_rows(matches_df, "variable", "match")
    ]
    assert (
        sum(is_correct) >= 0.99 * len(is_correct)
        and sum(is_correct) >= 0.9 * 2 * n_fields
    )


def test_matching_finds_renamed_fields_in_sample_tables(spark, medium_dir):
    matches_df = models.cross_source_variable_matching(spark, medium_dir)
    assert {
        frozenset(pair) for pair in collect_sorted_rows(matches_df, "variable", "match")
    } == {
        frozenset(["código postal", "zona_postal"]),
        frozenset(["ingreso_mensual", "renta_mes"]),
        frozenset(["ingreso_mensual", "sueldo"]),
        frozenset(["renta_mes", "sueldo"]),
    }


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_no_matches_when_sources_share_variable_names(spark, request, tables):
    assert models.cross_source_variable_matching(
        spark, request.getfixturevalue(tables)
    ).isEmpty()


def test_rare_text_features_are_learned_outside_the_solver(
    spark, tmp_path, monkeypatch
):
    def make_record(created_at, n, flagged):
        noise = {f"q{i}": f"answer {rng.randrange(10)}" for i in range(4)}
        rare_fields = {"flag": "yes", "twin": "yes", "fee": "9000"}
        signal = rare_fields if flagged else {"fee": str(rng.randint(95, 105))}
        status = "Aprobado" if flagged or n % 5 == 1 else "Rechazado"
        return created_at, status, {"plan": "p", "note": f"note {n}", **noise, **signal}

    def load_and_capture(path):
        fitted_pipelines.append(original_load(path))
        return fitted_pipelines[-1]

    rng = random.Random(4)
    fitted_pipelines = []
    original_load = PipelineModel.load
    monkeypatch.setattr("formgrid.models.features.COMMON_TEXTS", 20)
    monkeypatch.setattr(PipelineModel, "load", load_and_capture)
    train = [make_record(OLD, n, flagged=n % 50 == 0) for n in range(1000)]
    data_dir = write_application_tables(
        tmp_path, [*train, make_record(NEW, -1, False), make_record(NEW, -2, True)]
    )
    unflagged, flagged = collect_sorted_rows(models.status_prediction(spark, data_dir))
    assert unflagged[-1] < 0.5 < flagged[-1]
    unflagged, flagged = collect_sorted_rows(
        models.numeric_cell_imputation(spark, data_dir, target="fee")
    )
    assert (unflagged[-1], flagged[-1]) == pytest.approx((100, 9000), rel=0.1)
    assert [pipeline.stages[0].numFeatures for pipeline in fitted_pipelines] == [22, 20]
