"""A cross-fitted additive model over categorical factors.

A prediction is the overall mean plus one effect per factor. Factors are fitted sequentially, each
to the residuals of the previous ones, and the effects of levels with few observations are shrunk
towards zero. Effects are stored in a DataFrame, so factors may have any cardinality.

Rows are split into folds by key. A single fit produces one model per held-out fold, for
out-of-fold predictions without target leakage, and one model trained on all rows, for new data.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.core.scratch import materialize
from rostermill.functions.draws import KeyedRandom
from rostermill.operators.columns import union_all
from rostermill.operators.joins import join_null_safe

FOLDS = 5
# The ``held_out`` value of the model that is trained on every fold.
NO_FOLD = -1

_MEAN = "mean"


@dataclass(frozen=True)
class EffectsModel:
    """A model specification; ``fit`` returns its effects as a DataFrame that can be saved.

    Attributes:
        key: the integer column that assigns rows to folds.
        factors: expressions by name, in fitting order. Null is treated as its own level.
        prior_rows: the shrinkage strength, as a pseudo-count of zero-effect rows per level. By
            default it is estimated per factor as the within-level to between-level variance ratio.
    """

    key: str
    factors: Mapping[str, Column]
    prior_rows: float | None = None
    seed: int = 42

    def fold(self) -> Column:
        """Return each row's fold, derived deterministically from its key."""
        return (
            KeyedRandom(F.col(self.key), self.seed)
            .integer("fold", 0, FOLDS - 1)
            .cast("int")
        )

    def fit(self, df: DataFrame, target: Column) -> DataFrame:
        """Fit on rows with a non-null target and return ``(held_out, factor, level, effect)``."""
        cells = materialize(self._training_cells(df, target.cast("double")))
        effects = []
        for factor in (_MEAN, *self.factors):
            effects.append(materialize(self._fit_factor(cells, factor)))
            joined = _join_effect(cells, effects[-1], factor)
            cells = joined.withColumn(
                "residual", F.col("residual") - F.col(f"_effect_{factor}")
            )
        return union_all(effects)

    def predict(
        self, df: DataFrame, effects: DataFrame, output_col: str, cross_fitted: bool
    ) -> DataFrame:
        """Add predictions as ``output_col``, which is null only if the model had no training rows.

        With ``cross_fitted``, each row is scored by the model trained without its fold.
        """
        held_out = self.fold() if cross_fitted else F.lit(NO_FOLD)
        joined = df.withColumns({"held_out": held_out, **self._levels()})
        for factor in (_MEAN, *self.factors):
            joined = _join_effect(joined, effects, factor)
        terms = (F.coalesce(f"_effect_{factor}", F.lit(0.0)) for factor in self.factors)
        return joined.select(
            *df.columns, sum(terms, F.col(f"_effect_{_MEAN}")).alias(output_col)
        )

    def _levels(self) -> dict[str, Column]:
        factors = {_MEAN: F.lit(""), **self.factors}
        return {
            f"_level_{name}": value.cast("string") for name, value in factors.items()
        }

    def _training_cells(self, df: DataFrame, target: Column) -> DataFrame:
        """Compute target count, mean and centred sum of squares per model and level combination."""
        levels = self._levels()
        labelled = df.filter(target.isNotNull()).withColumns(
            {"fold": self.fold(), **levels}
        )
        fold_stats = labelled.groupBy("fold", *levels).agg(
            F.count("*").alias("n"),
            F.sum(target).alias("total"),
            F.sum(target * target).alias("squares"),
        )
        n, total = F.sum("n"), F.sum("total")
        return (
            fold_stats.withColumn(
                "held_out", F.explode(F.lit([NO_FOLD, *range(FOLDS)]))
            )
            .filter("held_out <> fold")
            .groupBy("held_out", *levels)
            .agg(
                n.alias("n"),
                (total / n).alias("residual"),
                (F.sum("squares") - total * total / n).alias("scatter"),
            )
        )

    def _fit_factor(self, cells: DataFrame, factor: str) -> DataFrame:
        level_stats = cells.groupBy(
            "held_out", F.col(f"_level_{factor}").alias("level")
        ).agg(
            F.sum("n").alias("n"),
            F.expr("sum(n * residual) AS total"),
            F.expr("sum(scatter + n * residual * residual) AS squares"),
        )
        prior_rows = 0 if factor == _MEAN else self.prior_rows
        if prior_rows is None:
            # Broadcast the variances, which have only one row per model.
            level_stats = level_stats.join(
                F.broadcast(_estimate_variances(level_stats)), "held_out"
            )
            effect = F.expr(
                "coalesce(try_divide(total * between, n * between + within), 0)"
            )
        else:
            effect = F.col("total") / (F.col("n") + prior_rows)
        effects = level_stats.withColumns({"factor": F.lit(factor), "effect": effect})
        return effects.select("held_out", "factor", "level", "effect")


def _estimate_variances(level_stats: DataFrame) -> DataFrame:
    """Compute moment estimates of within-level and between-level variance, as in one-way ANOVA."""
    n_rows, n_levels = F.sum("n"), F.count("*")
    explained_ss = F.expr("sum(total * total / n)")
    within = F.abs(F.try_divide(F.sum("squares") - explained_ss, n_rows - n_levels))
    between = F.greatest((explained_ss - n_levels * within) / n_rows, F.lit(0.0))
    return level_stats.groupBy("held_out").agg(
        within.alias("within"), between.alias("between")
    )


def _join_effect(df: DataFrame, effects: DataFrame, factor: str) -> DataFrame:
    factor_effects = effects.filter(F.col("factor") == factor).selectExpr(
        "held_out", f"level AS _level_{factor}", f"effect AS _effect_{factor}"
    )
    return join_null_safe(df, factor_effects, ["held_out", f"_level_{factor}"])
