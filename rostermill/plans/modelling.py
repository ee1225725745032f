"""Jobs that fit models to employee data instead of applying fixed rules. All are reproducible."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.core.parallel import run_concurrently
from rostermill.hr import learning
from rostermill.hr.rules import SALARY_RULE, clean_label
from rostermill.hr.schema import DEPARTMENTS, EMPLOYEES
from rostermill.operators.cleaning import ANY_ISSUE
from rostermill.operators.outliers import clip_outliers
from rostermill.operators.profiling import confusion_counts
from rostermill.operators.quantiles import exact_median
from rostermill.sources.store import Store
from rostermill.sources.tables import read_table, read_tables


def salary_outliers_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each position's plausible salary range by iterative three-sigma clipping."""
    employees = read_table(spark, data_dir, EMPLOYEES)
    normalized = employees.withColumn("position", clean_label(F.col("position")))
    return clip_outliers(normalized, "salary", ["position"])


def salary_effects_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Regress salary on position, department and tenure.

    Returns the estimated starting salary for each department and position.
    """
    employees, departments = read_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    effects = learning.estimate_salary_effects(employees, departments, as_of)
    return (
        Store(spark, output_dir)
        .publish("salary_effects_model", effects)
        .selectExpr(
            "department_name",
            "position",
            "employee_count",
            "avg_salary",
            "position_effect + department_effect AS starting_salary",
            "raise_per_year",
        )
    )


def impute_salary_by_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing or invalid salaries with predictions from position, department and start year.

    Predictions are out-of-fold to avoid target leakage. The model is saved for later batches,
    along with its held-out error and that of a median baseline.
    """
    employees = read_table(spark, data_dir, EMPLOYEES)
    store = Store(spark, output_dir)
    valid_salary = SALARY_RULE.usable(F.col("salary"))
    model, median = run_concurrently(
        spark,
        lambda: store.publish("salary_model", learning.fit_salary_model(employees)),
        lambda: exact_median(employees.select(valid_salary.alias("salary")), "salary"),
    )
    predictions = learning.with_predicted_salary(
        employees, model, cross_fitted=True
    ).select(
        "employee_id",
        F.coalesce(valid_salary, "predicted_salary").cast("int").alias("salary"),
        valid_salary.isNull().alias("was_imputed"),
        "predicted_salary",
    )
    imputed = store.publish("salaries_imputed_by_model", predictions)
    error_metrics = learning.evaluate_salary_predictions(
        imputed.filter("NOT was_imputed"), median
    )
    store.publish("salary_model_errors", error_metrics)
    return imputed


def dirty_row_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on ``is_dirty`` to detect corrupt rows, including titles range rules miss.

    Scores are out-of-fold to avoid target leakage. The model is saved for later batches, along
    with its held-out precision and recall and those of the ``has_any_issue`` baseline.
    """
    employees = read_table(spark, data_dir, EMPLOYEES)
    store = Store(spark, output_dir)
    model = store.publish("dirty_row_model", learning.fit_dirt_model(employees))
    predictions = learning.with_dirty_score(employees, model, cross_fitted=True).select(
        "employee_id", "is_dirty", ANY_ISSUE, "dirty_score", "predicted_dirty"
    )
    scores = store.publish("dirty_row_scores", predictions)
    metrics = confusion_counts(scores, ["predicted_dirty", ANY_ISSUE], "is_dirty")
    store.publish("dirty_row_model_accuracy", metrics)
    return scores


def employee_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster employees into five segments by salary and tenure, and write the centroids."""
    store = Store(spark, output_dir)
    employees = read_table(spark, data_dir, EMPLOYEES)
    segments = store.publish("employee_segments", learning.segment_employees(employees))
    centroids = segments.groupBy("segment").agg(
        F.count("*").alias("employee_count"),
        F.avg("salary_scaled").alias("salary_scaled"),
        F.avg("tenure_scaled").alias("tenure_scaled"),
    )
    store.publish("segment_centres", centroids)
    return segments
