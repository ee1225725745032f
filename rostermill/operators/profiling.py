"""Column profiles in long format. The number of scans does not grow with the number of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, StringType

from rostermill.core.literals import create_literal_df
from rostermill.operators.columns import (
    normalize_nulls,
    quoted,
    make_struct,
    stack,
    union_all,
)
from rostermill.operators.imputation import most_frequent
from rostermill.operators.quantiles import moments_and_quantiles

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def _resolve_columns(
    df: DataFrame, columns: Sequence[str] | None, *types: type
) -> Sequence[str]:
    selected = columns or [
        field.name for field in df.schema if isinstance(field.dataType, types)
    ]
    if not selected:
        raise ValueError(
            f"No column of type {' or '.join(dtype.__name__ for dtype in types)}"
        )
    return selected


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row count and column count."""
    return df.agg(
        F.count("*").alias("row_count"), F.lit(len(df.columns)).alias("column_count")
    )


def count_where(
    df: DataFrame, conditions: Mapping[str, Column], label_col: str, count_col: str
) -> DataFrame:
    """Return one row per named condition, with the number of matching rows."""
    counts = (
        make_struct(**{label_col: name, count_col: F.count_if(cond)})
        for name, cond in conditions.items()
    )
    return df.select(stack(counts))


def column_counts(df: DataFrame) -> DataFrame:
    """Return each column's ordinal position, data type, row count and non-missing count."""
    counts = normalize_nulls(df).selectExpr(
        "count(*) AS row_count",
        f"array({', '.join(f'count({quoted(name)})' for name in df.columns)}) AS present",
    )
    names, types = zip(*df.dtypes)
    return counts.select("row_count", F.posexplode("present")).select(
        F.lit(list(names))[F.col("pos")].alias("column_name"),
        (F.col("pos") + 1).alias("ordinal"),
        F.lit(list(types))[F.col("pos")].alias("data_type"),
        "row_count",
        F.col("col").alias("non_null_count"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Count the null and NaN values in each column."""
    return column_counts(df).selectExpr(
        "column_name", "row_count - non_null_count AS null_count"
    )


def duplicate_counts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row of duplicate counts for ``key``. Nulls match, even in a composite key."""
    group_size, zero = F.col("_size"), F.lit(0)
    return (
        df.groupBy(*key)
        .agg(F.count("*").alias("_size"))
        .select(
            F.coalesce(F.sum(group_size), zero).alias("row_count"),
            F.count("*").alias("distinct_keys"),
            F.coalesce(F.sum(group_size - 1), zero).alias("duplicate_rows"),
            F.count_if(group_size > 1).alias("repeated_keys"),
            F.coalesce(F.max(group_size), zero).alias("max_rows_per_key"),
        )
    )


def describe_numbers(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles of numeric columns."""
    probabilities = {"min_value": 0, **QUARTILES, "max_value": 1}
    stats = moments_and_quantiles(
        df, _resolve_columns(df, columns, NumericType), list(probabilities.values())
    )
    stats_ddl = ", ".join(f"{name} double" for name in ("mean", "std", *probabilities))
    rows = [(name, *values) for name, values in stats.items()]
    return create_literal_df(
        df.sparkSession, rows, f"column_name string, n long, {stats_ddl}"
    )


def describe_dates(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the count, min and max of date columns, with mean and quartiles in epoch days."""
    columns = _resolve_columns(df, columns, DateType)
    return _stats_to_dates(describe_numbers(_to_epoch_days(df, columns), columns))


def describe_numbers_and_dates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute ``describe_numbers`` and ``describe_dates`` from the same scans."""
    date_cols = _resolve_columns(df, None, DateType)
    stats_df = describe_numbers(_to_epoch_days(df, date_cols))
    is_date = F.col("column_name").isin(date_cols)
    return stats_df.filter(~is_date), _stats_to_dates(stats_df.filter(is_date))


def _to_epoch_days(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({name: F.unix_date(F.col(quoted(name))) for name in columns})


def _stats_to_dates(stats_df: DataFrame) -> DataFrame:
    return stats_df.select(
        "column_name",
        "n",
        F.date_from_unix_date(F.col("min_value").cast("int")).alias("min_date"),
        F.date_from_unix_date(F.col("max_value").cast("int")).alias("max_date"),
        *(F.col(name).alias(f"{name}_day") for name in ("mean", *QUARTILES)),
    )


def _label_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column, value, size)`` counts by column index, plus a zero-count null for each."""
    boolean_counts, string_entries = [], []
    for index, name in enumerate(columns):
        value = F.col(quoted(name))
        if isinstance(df.schema[name].dataType, BooleanType):
            # Two conditional counts are far cheaper than unpivoting and grouping the values.
            for label, cond in (("true", value), ("false", ~value)):
                boolean_counts.append(
                    make_struct(column=index, value=label, size=F.count_if(cond))
                )
        else:
            string_entries.append(make_struct(column=index, value=value.cast("string")))

    null_rows = [(index, None, 0) for index in range(len(columns))]
    counts = [
        create_literal_df(
            df.sparkSession, null_rows, "column int, value string, size long"
        )
    ]
    if boolean_counts:
        counts.append(df.select(stack(boolean_counts)).filter("size > 0"))
    if string_entries:
        non_null_df = df.select(stack(string_entries)).filter("value IS NOT NULL")
        counts.append(
            non_null_df.groupBy("column", "value").agg(F.count("*").alias("size"))
        )
    return union_all(counts)


def describe_labels(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the count, distinct count and mode (lowest on ties) of string and boolean columns."""
    columns = _resolve_columns(df, columns, StringType, BooleanType)
    counts = _label_counts(df, columns)
    stats_df = counts.groupBy("column").agg(
        F.lit(list(columns))[F.col("column")].alias("column_name"),
        F.sum("size").alias("n"),
        F.count("value").alias("distinct_count"),
        most_frequent("value", "size").alias("top_value"),
        F.nullif(F.max("size"), F.lit(0)).alias("top_count"),
    )
    return stats_df.drop("column")


def confusion_counts(
    df: DataFrame, flag_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Return the confusion matrix, precision and recall of each boolean flag.

    ``label_col`` holds the ground truth; rows where it is null count as unlabelled.
    """
    counts = df.groupBy(label_col, *flag_cols).agg(F.count("*").alias("_size"))

    def count_matching(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_size"))), F.lit(0))

    def build_confusion_struct(name: str) -> Column:
        predicted, actual = F.col(name), F.col(label_col)
        return make_struct(
            flag=name,
            flagged_dirty=count_matching(predicted & actual),
            flagged_clean=count_matching(predicted & ~actual),
            unflagged_dirty=count_matching(~predicted & actual),
            unflagged_clean=count_matching(~predicted & ~actual),
            flagged_unlabelled=count_matching(predicted & actual.isNull()),
        )

    return counts.select(
        stack(build_confusion_struct(name) for name in flag_cols)
    ).selectExpr(
        "*",
        "try_divide(flagged_dirty, flagged_dirty + flagged_clean) AS flag_precision",
        "try_divide(flagged_dirty, flagged_dirty + unflagged_dirty) AS flag_recall",
    )
