"""Exact least squares for two-way fixed effects: ``y = effect of a + effect of b + slope * x``.

Rows are aggregated to one cell per pair of levels. Factor ``a`` may have any cardinality and is
absorbed by demeaning within its levels. This leaves a linear system with one unknown per level
of ``b``. It is solved for both x and y, and the slope comes from regressing the y residuals on the
x residuals (the Frisch-Waugh-Lovell theorem). MLlib's exact solver is limited to 4096 features and
does not handle the singular systems that two sets of fixed effects always produce.

The system is solved on the driver and takes 8 bytes per pair of levels of ``b``: 13 KB for 40
levels, 200 MB for 5,000. Choose as ``b`` the factor whose cardinality does not grow with the data.
"""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.core.literals import create_literal_df
from rostermill.core.scratch import materialize
from rostermill.operators.joins import join_group_summary

# If the factors leave less than this fraction of x unexplained, the slope is not identified.
_MIN_RESIDUAL_VARIATION = 1e-18

_VARIABLES = ("x", "y")


def fit_two_way(df: DataFrame, a: str, b: str, x: str, y: str) -> DataFrame:
    """Fit the model on null-free input and return one row per observed pair of levels.

    The columns are both factors, ``n``, ``mean`` (of y), ``<a>_effect``, ``<b>_effect`` and
    ``slope``. Only the sum of the two effects is identified. The slope is 0 if x is collinear
    with the factors.
    """
    n = F.count("*")
    cells = materialize(
        df.groupBy(F.col(a).alias("a"), F.col(b).alias("b")).agg(
            n.alias("n"),
            F.avg(x).alias("x"),
            F.avg(y).alias("y"),
            (F.var_pop(x) * n).alias("xx"),
            (F.covar_pop(x, y) * n).alias("xy"),
        )
    )
    with_b_effects = cells.join(_solve_normal_equations(cells), "b")
    a_effects = with_b_effects.groupBy("a").agg(
        *(
            _weighted_mean(F.col(v) - F.col(f"b_{v}")).alias(f"a_{v}")
            for v in _VARIABLES
        )
    )
    fitted = join_group_summary(with_b_effects, a_effects, ["a"])
    slope = _estimate_slope(fitted)
    return fitted.select(
        F.col("a").alias(a),
        F.col("b").alias(b),
        "n",
        F.col("y").alias("mean"),
        (F.col("a_y") - slope * F.col("a_x")).alias(f"{a}_effect"),
        (F.col("b_y") - slope * F.col("b_x")).alias(f"{b}_effect"),
        F.lit(slope).alias("slope"),
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(F.col("n") * value) / F.sum("n")


def _estimate_slope(fitted: DataFrame) -> float:
    resid_xx, resid_xy, total_xx = fitted.selectExpr(
        "sum(xx + n * pow(x - a_x - b_x, 2))",
        "sum(xy + n * (x - a_x - b_x) * (y - a_y - b_y))",
        "sum(xx + n * x * x)",
    ).first()
    return (
        resid_xy / resid_xx
        if total_xx and resid_xx > _MIN_RESIDUAL_VARIATION * total_xx
        else 0.0
    )


def _solve_normal_equations(cells: DataFrame) -> DataFrame:
    """Aggregate the normal equations in Spark, solve them, and return ``(b, b_x, b_y)``."""
    levels = sorted(level for [level] in cells.select("b").distinct().collect())
    spark, n_levels = cells.sparkSession, len(levels)
    level_type = cells.schema["b"].dataType.simpleString()
    schema = f"b {level_type}, b_x double, b_y double"
    if not levels:
        return create_literal_df(spark, [], schema)
    level_index = create_literal_df(
        spark, enumerate(levels), f"place int, b {level_type}"
    )
    indexed_cells = cells.join(F.broadcast(level_index), "b")

    # Per level of a: its share of rows at each level of b, followed by its means of x and y.
    profiles = indexed_cells.groupBy("a").agg(
        F.map_from_entries(F.collect_list(F.struct("place", "n"))).alias("counts"),
        F.sum("n").alias("total"),
        F.array(*(_weighted_mean(F.col(v)) for v in _VARIABLES)).alias("means"),
    )
    shares = F.expr(
        f"transform(sequence(0, {n_levels - 1}), i -> coalesce(counts[i], 0) / total)"
    )
    profiles = profiles.select("a", F.concat(shares, "means").alias("profile"))
    equations = (
        join_group_summary(indexed_cells, profiles, ["a"])
        .groupBy("place")
        .agg(
            F.sum("n").alias("n"),
            F.array(*(F.sum(F.col("n") * F.col(v)) for v in _VARIABLES)).alias(
                "totals"
            ),
            Summarizer.sum(array_to_vector(F.col("profile")), F.col("n")).alias(
                "absorbed"
            ),
        )
    )

    _, counts, totals, vectors = zip(*sorted(equations.collect()))
    absorbed = np.array([vector.toArray() for vector in vectors])
    # Scaling by the counts puts the eigenvalues in [0, 1], so a fixed threshold is safe.
    scale = 1 / np.sqrt(np.array(counts))[:, None]
    eigvals, eigvecs = np.linalg.eigh(
        (np.diag(counts) - absorbed[:, :n_levels]) * scale * scale.T
    )
    eigvecs = eigvecs[:, eigvals > 1e-12]
    eigvals = eigvals[eigvals > 1e-12]
    rhs = (np.array(totals) - absorbed[:, n_levels:]) * scale
    effects = scale * (eigvecs / eigvals) @ (eigvecs.T @ rhs)
    return create_literal_df(spark, zip(levels, *effects.T.tolist()), schema)
