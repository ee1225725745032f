"""Salary, data quality and employee segmentation models."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.functions.dates import DAYS_PER_YEAR, days_since
from rostermill.functions.numbers import clamp
from rostermill.functions.text import normalize_for_comparison
from rostermill.hr.rules import (
    EMPLOYEE_CLEANER,
    ISSUE_FLAGS,
    MAX_SALARY,
    MIN_SALARY,
    SALARY_RULE,
    START_DATE_RULE,
    clean_label,
)
from rostermill.models.effects import EffectsModel
from rostermill.models.kmeans import fit_centres, nearest_centre
from rostermill.models.two_way import fit_two_way
from rostermill.operators.cleaning import ANY_ISSUE
from rostermill.operators.columns import make_struct, stack
from rostermill.operators.scaling import scale_between

NUM_SEGMENTS = 5


def _build_salary_model() -> EffectsModel:
    factors = {
        "position": normalize_for_comparison(F.col("position")),
        "start_year": F.year(START_DATE_RULE.usable(F.col("start_date"))),
        "department": F.col("department_id"),
    }
    return EffectsModel("employee_id", factors)


def fit_salary_model(employees: DataFrame) -> DataFrame:
    """Fit a model on valid salaries, using position, start year and department as features."""
    return _build_salary_model().fit(employees, SALARY_RULE.usable(F.col("salary")))


def with_predicted_salary(
    employees: DataFrame, model: DataFrame, cross_fitted: bool = False
) -> DataFrame:
    """Add ``predicted_salary``, clamped to the valid range.

    Set ``cross_fitted`` when scoring the training data.
    """
    predictions_df = _build_salary_model().predict(
        employees, model, "predicted_salary", cross_fitted
    )
    prediction = F.coalesce("predicted_salary", F.lit((MIN_SALARY + MAX_SALARY) / 2))
    rounded_prediction = F.rint(clamp(prediction, MIN_SALARY, MAX_SALARY) * 100) / 100
    return predictions_df.withColumn("predicted_salary", rounded_prediction)


def evaluate_salary_predictions(
    predictions_df: DataFrame, median: float | None
) -> DataFrame:
    """Compute RMSE and MAE on valid salaries for the model and a median baseline."""
    salary = SALARY_RULE.usable(F.col("salary"))
    predictions_by_method = {
        "model": F.col("predicted_salary"),
        "median": F.lit(median).cast("int"),
    }
    metrics = (
        make_struct(
            method=method,
            n=F.count(salary),
            rmse=F.sqrt(F.avg(F.pow(salary - prediction, 2))),
            mae=F.avg(F.abs(salary - prediction)),
        )
        for method, prediction in predictions_by_method.items()
    )
    return predictions_df.select(stack(metrics))


def _build_dirty_rate_model() -> EffectsModel:
    """Build a model with hierarchical factors, so rare spellings back off to their title's rate."""
    has_issue = F.col(ANY_ISSUE).cast("string")
    factors = {
        "issues": sum(
            F.col(flag).cast("int") * 2**bit for bit, flag in enumerate(ISSUE_FLAGS)
        ),
        "title": F.concat_ws(
            ":", has_issue, normalize_for_comparison(F.col("position"))
        ),
        "spelling": F.concat_ws(":", has_issue, "position"),
    }
    return EffectsModel("employee_id", factors, prior_rows=3)


def fit_dirt_model(employees: DataFrame) -> DataFrame:
    """Fit a model of the ``is_dirty`` rate, using the issue flags and job title as features."""
    return _build_dirty_rate_model().fit(
        EMPLOYEE_CLEANER.flag(employees), F.col("is_dirty")
    )


def with_dirty_score(
    employees: DataFrame, model: DataFrame, cross_fitted: bool = False
) -> DataFrame:
    """Add the issue flags, ``dirty_score`` and ``predicted_dirty``.

    Set ``cross_fitted`` when scoring the training data.
    """
    flagged_df = EMPLOYEE_CLEANER.flag(employees)
    scored_df = _build_dirty_rate_model().predict(
        flagged_df, model, "dirty_score", cross_fitted
    )
    # Fall back to the range rules when there is no labelled training data.
    score = F.coalesce("dirty_score", F.col(ANY_ISSUE).cast("double"))
    scored_df = scored_df.withColumn(
        "dirty_score", F.rint(clamp(score, 0, 1) * 1e6) / 1e6
    )
    return scored_df.withColumn("predicted_dirty", F.col("dirty_score") >= 0.5)


def estimate_salary_effects(
    employees: DataFrame, departments: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Estimate least-squares effects of position, department and tenure on valid salaries."""
    usable_df = EMPLOYEE_CLEANER.only("start_date", "salary").keep_usable(employees)
    training_df = usable_df.dropna(subset=["start_date", "salary"]).join(
        departments, "department_id"
    )
    training_df = training_df.withColumns(
        {
            "position": clean_label(F.col("position")),
            "days": days_since(F.col("start_date"), as_of),
        }
    )
    return fit_two_way(
        training_df, "position", "department_name", "days", "salary"
    ).select(
        "department_name",
        "position",
        F.col("n").alias("employee_count"),
        F.col("mean").alias("avg_salary"),
        "position_effect",
        F.col("department_name_effect").alias("department_effect"),
        (F.col("slope") * DAYS_PER_YEAR).alias("raise_per_year"),
    )


def segment_employees(
    employees: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster employees with k-means on cleaned, min-max scaled salary and tenure.

    Returns the scaled features and a ``segment`` numbered from 1 by ascending mean salary.
    Scaled tenure does not depend on the as-of date.
    """
    cleaned_df = EMPLOYEE_CLEANER.only("start_date", "salary").clean(employees)
    features = {
        "salary_scaled": F.col("salary"),
        "tenure_scaled": -F.unix_date("start_date"),
    }
    bounds = cleaned_df.select(
        *(F.array(F.min(feature), F.max(feature)) for feature in features.values())
    ).first()
    scaled_features = (
        scale_between(features[name], *min_max).alias(name)
        for name, min_max in zip(features, bounds)
    )
    features_df = cleaned_df.select("employee_id", *scaled_features)
    centroids = fit_centres(features_df, *features, num_segments)
    return features_df.withColumn(
        "segment", nearest_centre(*map(F.col, features), centroids) + 1
    )
