"""Test models against NumPy and simple baselines, and check for target leakage."""

import random
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rostermill.core.literals import create_literal_df
from rostermill.hr import learning
from rostermill.hr.schema import EMPLOYEES
from rostermill.models.kmeans import fit_centres, nearest_centre
from rostermill.models.two_way import fit_two_way
from rostermill.plans import modelling, shared_sql
from rostermill.sources.store import Store
from rostermill.sources.tables import read_table
from tests.support import AS_OF, connect_duckdb, collect_sorted_rows, fetch_sql_rows

RNG = random.Random(9)


def fit_least_squares(rows):
    """Fit (a, b, x, y) rows by least squares and return the slope and each (a, b) intercept."""
    a, b, x, y = zip(*rows)
    dummies = pd.get_dummies(pd.DataFrame({"a": a, "b": b}).astype(str)).to_numpy(float)
    design = np.column_stack([dummies, x])
    if np.linalg.matrix_rank(design) == np.linalg.matrix_rank(dummies):
        design[:, -1] = 0
    weights = np.linalg.lstsq(design, np.array(y, float))[0]
    return weights[-1], dict(zip(zip(a, b), dummies @ weights[:-1]))


def make_noisy_rows(level_pairs, x=lambda a, b: RNG.randrange(3000)):
    rows = [
        (f"p{a}", f"d{b}", x(a, b), 90000 + 1000 * a - 700 * b) for a, b in level_pairs
    ]
    return [
        (a, b, days, base + 5 * days + RNG.randrange(9000)) for a, b, days, base in rows
    ]


DESIGNS = {
    "dense": make_noisy_rows(
        [(RNG.randrange(8), RNG.randrange(5)) for _ in range(200)]
    ),
    "chain and island": make_noisy_rows(
        [(i, i + step) for i in range(5) for step in (0, 0, 1)] + [(20, 20)]
    ),
    "factors fix x": make_noisy_rows(
        [(i % 3, i % 4) for i in range(30)], x=lambda a, b: 100 * a + 7 * b
    ),
    "x varies only between cells": make_noisy_rows(
        product((0, 1), (0, 1)), x=lambda a, b: 3000 + a * b
    ),
    "600 departments": make_noisy_rows(
        [(RNG.randrange(6), i % 600) for i in range(1800)]
    ),
    "one row": make_noisy_rows([(0, 0)]),
}


@pytest.mark.parametrize("design", DESIGNS)
def test_two_way_fit_matches_least_squares(spark, design):
    df = create_literal_df(spark, DESIGNS[design], "p string, d string, x int, y int")
    cells = fit_two_way(df, "p", "d", "x", "y").collect()
    slope, intercepts = fit_least_squares(DESIGNS[design])
    assert [cell.slope for cell in cells] == pytest.approx(
        [slope] * len(cells), rel=1e-8, abs=1e-8
    )
    actual = {(cell.p, cell.d): cell.p_effect + cell.d_effect for cell in cells}
    assert actual == pytest.approx(intercepts, rel=1e-8)


def test_salary_effects_match_row_level_least_squares(spark, populated_data, tmp_path):
    training_sql = f"""
        SELECT department_name, {shared_sql.title("position")},
               ({shared_sql.AS_OF} - start_date) / 365.25::DOUBLE, salary
        FROM employees JOIN departments USING (department_id)
        WHERE {shared_sql.VALID_SALARY} AND {shared_sql.VALID_START}"""
    slope, intercepts = fit_least_squares(fetch_sql_rows(training_sql, populated_data))

    rows = modelling.salary_effects_model(
        spark, populated_data, tmp_path, AS_OF
    ).collect()
    assert {row[:2]: row.starting_salary for row in rows} == pytest.approx(
        intercepts, rel=1e-10
    )
    assert rows[0].raise_per_year == pytest.approx(slope, rel=1e-10)
    assert Store(spark, tmp_path).report("salary_effects_model").read().count() == len(
        rows
    )


def test_salary_model_outperforms_position_mean_and_global_median(
    spark, small_data, tmp_path
):
    result_pdf = modelling.impute_salary_by_model(
        spark, small_data, tmp_path
    ).toPandas()
    with connect_duckdb(small_data) as connection:
        [(baseline_rmse,)] = connection.sql(
            f"""SELECT sqrt(avg(miss * miss)) FROM (
                SELECT salary - coalesce(
                           (sum(salary) OVER peers - salary) / nullif(count(*) OVER peers - 1, 0),
                           (sum(salary) OVER () - salary) / (count(*) OVER () - 1)) AS miss
                FROM employees WHERE {shared_sql.VALID_SALARY}
                WINDOW peers AS (PARTITION BY {shared_sql.title("position")}))"""
        ).fetchall()

    observed_pdf = result_pdf[~result_pdf.was_imputed]
    imputed_pdf = result_pdf[result_pdf.was_imputed]
    rmse = np.sqrt(((observed_pdf.salary - observed_pdf.predicted_salary) ** 2).mean())
    assert rmse < baseline_rmse
    assert result_pdf.predicted_salary.between(60000, 200000).all()
    assert (imputed_pdf.salary == imputed_pdf.predicted_salary.astype(int)).all()
    metrics_df = (
        Store(spark, tmp_path)
        .report("salary_model_errors")
        .read()
        .select("method", "rmse")
    )
    errors = dict(metrics_df.collect())
    assert errors["model"] == pytest.approx(rmse) and errors["model"] < errors["median"]


def test_salary_model_does_not_overfit_irrelevant_features(spark):
    rng, rows, noise = random.Random(1), [], []
    for i in range(600):
        start_date = date(rng.randint(2015, 2024), 1, 1)
        noise.append(int(rng.gauss(0, 3000)))
        salary = 80000 + 25000 * (i % 4) + noise[-1]
        rows.append((i, "", f"p{i % 4}", start_date, salary, rng.randrange(200), False))
    employees_df = create_literal_df(spark, rows, EMPLOYEES.ddl)

    model = learning.fit_salary_model(employees_df)
    predictions_df = learning.with_predicted_salary(
        employees_df, model, cross_fitted=True
    )
    true_model_rmse = np.sqrt(np.mean(np.square(noise)))
    assert (
        learning.evaluate_salary_predictions(predictions_df, None).first().rmse
        < 1.02 * true_model_rmse
    )


def test_classifier_outperforms_rules_and_flags_out_of_domain_positions(
    spark, sample_data, tmp_path
):
    scores_df = modelling.dirty_row_classifier(spark, sample_data, tmp_path)
    positions_df = read_table(spark, sample_data, EMPLOYEES).select(
        "employee_id", "position"
    )
    scores_pdf = scores_df.join(positions_df, "employee_id").toPandas()
    assert scores_pdf.dirty_score.between(0, 1).all()
    assert (scores_pdf.predicted_dirty == (scores_pdf.dirty_score >= 0.5)).all()

    labelled_pdf = scores_pdf.dropna(subset="is_dirty").astype({"is_dirty": bool})
    error_counts = (
        labelled_pdf[["predicted_dirty", "has_any_issue"]]
        .ne(labelled_pdf.is_dirty, axis=0)
        .sum()
    )
    assert error_counts["predicted_dirty"] < error_counts["has_any_issue"] / 2
    labels = labelled_pdf.groupby("position").is_dirty
    out_of_domain_pdf = labelled_pdf[
        (labels.transform("size") >= 20) & (labels.transform("mean") > 0.9)
    ]
    assert out_of_domain_pdf.predicted_dirty.mean() > 0.95
    accuracy_df = Store(spark, tmp_path).report("dirty_row_model_accuracy").read()
    recall = dict(accuracy_df.select("flag", "flag_recall").collect())
    assert recall["predicted_dirty"] > recall["has_any_issue"]


MODELS = {
    "salary": (
        learning.fit_salary_model,
        learning.with_predicted_salary,
        "predicted_salary",
    ),
    "is_dirty": (learning.fit_dirt_model, learning.with_dirty_score, "dirty_score"),
}


@pytest.mark.parametrize(
    "target, other_value", [("salary", "260000 - salary"), ("is_dirty", "NOT is_dirty")]
)
def test_predictions_avoid_target_leakage_and_are_independent_of_partitioning(
    spark, small_data, target, other_value
):
    fit, predict, prediction_col = MODELS[target]

    def collect_predictions(df):
        predictions_df = predict(df, fit(df), cross_fitted=True)
        return dict(predictions_df.select("employee_id", prediction_col).collect())

    employees_df = read_table(spark, small_data, EMPLOYEES)
    employee_id = (
        employees_df.where("salary BETWEEN 60000 AND 100000 AND NOT is_dirty")
        .first()
        .employee_id
    )
    perturbed_target = F.expr(
        f"if(employee_id = {employee_id}, {other_value}, {target})"
    )
    perturbed_df = employees_df.withColumn(target, perturbed_target)
    original = collect_predictions(employees_df)
    perturbed = collect_predictions(perturbed_df)
    assert perturbed[employee_id] == original[employee_id] and perturbed != original
    assert collect_predictions(employees_df.repartition(7)) == original


def test_saved_models_score_unseen_and_null_inputs(spark, small_data, tmp_path):
    modelling.impute_salary_by_model(spark, small_data, tmp_path)
    modelling.dirty_row_classifier(spark, small_data, tmp_path)
    store = Store(spark, tmp_path)
    rows = [
        (1, *[None] * 6),
        (2, "Wyn", "Astronaut", date(2020, 1, 1), 90000, -1, None),
    ]
    unseen_df = create_literal_df(spark, rows, EMPLOYEES.ddl)

    salaries_df = learning.with_predicted_salary(
        unseen_df, store.report("salary_model").read()
    )
    assert all(60000 < row.predicted_salary < 200000 for row in salaries_df.collect())
    scores_df = learning.with_dirty_score(
        unseen_df, store.report("dirty_row_model").read()
    )
    assert collect_sorted_rows(scores_df.select("employee_id", "predicted_dirty")) == [
        (1, True),
        (2, False),
    ]


def assert_good_clustering(points, labels):
    def compute_inertia(groups):
        return sum(
            points[groups == g].var(0).sum() * (groups == g).sum() for g in set(groups)
        )

    num_clusters = min(5, len(np.unique(points, axis=0)))
    assert sorted(set(labels)) == list(range(num_clusters))
    centres = np.array(
        [points[labels == label].mean(0) for label in range(num_clusters)]
    )
    assert (np.diff(centres[:, 0]) > -1e-9).all()
    distances = np.linalg.norm(points[:, None] - centres, axis=2)
    assert (distances[np.arange(len(points)), labels] - distances.min(1)).max() <= 0.02
    assert (
        compute_inertia(labels)
        <= compute_inertia((points >= points.mean(0)) @ [1, 2]) + 1e-12
    )


POINT_CLOUDS = {
    "uniform": [(RNG.random(), RNG.random()) for _ in range(800)],
    "line": [(0.0, RNG.random() ** 3) for _ in range(200)],
    "five points, four nearly equal": [(i * 1e-5, 0.0) for i in range(4)] * 9
    + [(1.0, 1.0)],
    "three points": [(0.0, 0.0), (0.5, 1.0), (1.0, 0.2)] * 4,
    "one point": [(0.0, 0.0)] * 3,
}


@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_kmeans_converges_without_empty_clusters(spark, cloud):
    df = create_literal_df(spark, POINT_CLOUDS[cloud], "a double, b double")
    centres = fit_centres(df, "a", "b", 5)
    rows = np.array(
        df.select("*", nearest_centre(F.col("a"), F.col("b"), centres)).collect()
    )
    assert_good_clustering(rows[:, :2], rows[:, 2].astype(int))


def test_employee_segments_converge_and_are_reproducible(spark, sample_data, tmp_path):
    segments_df = modelling.employee_segments(spark, sample_data, tmp_path)
    rows = np.array(segments_df.collect())
    assert_good_clustering(rows[:, 1:3], rows[:, 3].astype(int) - 1)
    assert rows[:, 1:3].min(0).tolist() == [0, 0] and rows[:, 1:3].max(0).tolist() == [
        1,
        1,
    ]

    repartitioned_df = read_table(spark, sample_data, EMPLOYEES).repartition(7)
    assert collect_sorted_rows(
        learning.segment_employees(repartitioned_df)
    ) == collect_sorted_rows(segments_df)
    centres = Store(spark, tmp_path).report("segment_centres").read().collect()
    assert sum(centre.employee_count for centre in centres) == len(rows)


@pytest.mark.parametrize(
    "job",
    [
        modelling.impute_salary_by_model,
        modelling.dirty_row_classifier,
        modelling.employee_segments,
    ],
    ids=lambda job: job.__name__,
)
@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_every_employee_has_a_non_null_prediction(spark, request, job, data):
    data_dir = request.getfixturevalue(data)
    non_null_df = job(spark, data_dir).drop("is_dirty").dropna()
    assert non_null_df.count() == read_table(spark, data_dir, EMPLOYEES).count()


def test_salary_effects_are_empty_for_empty_input(spark, empty_data):
    assert modelling.salary_effects_model(spark, empty_data).isEmpty()
