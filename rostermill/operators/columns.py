"""Helpers for validating, casting and reshaping DataFrame columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType

from rostermill.core.spec import TableSpec
from rostermill.functions.dates import to_date
from rostermill.functions.numbers import clamp, nan_to_null, to_number, to_long


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots are not parsed as field access."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(df: DataFrame, columns: Iterable[str], purpose: str) -> None:
    """Raise a ``ValueError`` listing any ``columns`` missing from ``df``."""
    existing = set(df.columns)
    if missing := [name for name in columns if name not in existing]:
        raise ValueError(
            f"Columns needed for {purpose} are absent: {', '.join(missing)}"
        )


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the columns of ``spec`` in schema order and cast them to their declared types.

    An invalid value fails the cast, except in a loosely typed column, where it becomes null.
    """
    require_columns(df, spec.columns, spec.name)
    if df.dtypes == list(spec.columns.items()):
        return df
    lenient_casts = {
        c: to_long(F.col(c), df.schema[c].dataType) for c in spec.loosely_typed
    }
    return df.withColumns(lenient_casts).selectExpr(
        *(
            f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
            for name, dtype in spec.columns.items()
        )
    )


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, so missing values are always null."""
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    return df.withColumns(
        {
            name: nan_to_null(F.col(quoted(name)), df.schema[name].dataType)
            for name in float_cols
        }
    )


def add_missing_columns(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are not filled."""
    missing = {
        name: F.lit(value) for name, value in defaults.items() if name not in df.columns
    }
    return df.withColumns(missing) if missing else df


def columns_to_coerce(df: DataFrame, spec: TableSpec) -> list[str]:
    """Return the input columns declared as integer or date that have another type in ``df``."""
    require_columns(df, spec.sent_columns, spec.name)
    expected_types = {"int": IntegralType, "bigint": IntegralType, "date": DateType}
    return [
        name
        for name in spec.sent_columns
        if not isinstance(
            df.schema[name].dataType, expected_types.get(spec.columns[name], DataType)
        )
    ]


def coerce(df: DataFrame, spec: TableSpec, clamped: Sequence[str] = ()) -> DataFrame:
    """Coerce input values to numbers or dates per ``spec``. Unparseable values become null.

    Numbers are rounded half away from zero but keep a wide type, so validation can still detect
    out-of-range values. The ``clamped`` columns saturate at the 32-bit limits instead.
    """

    def coerce_column(name: str) -> Column:
        col_and_type = F.col(name), df.schema[name].dataType
        return (
            to_date(*col_and_type)
            if spec.columns[name] == "date"
            else F.round(to_number(*col_and_type))
        )

    coerced_df = df.withColumns(
        {name: coerce_column(name) for name in columns_to_coerce(df, spec)}
    )
    return coerced_df.withColumns({name: clamp(F.col(name)) for name in clamped})


def select_where(df: DataFrame, condition: Column, *columns: Column | str) -> DataFrame:
    """Filter and project without re-evaluating expensive columns, such as parsed text.

    Predicate pushdown moves a plain filter below the projection and inlines a column's full
    expression at every reference. A generator that yields zero or one row is not pushed down.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def make_struct(**fields: object) -> Column:
    """Build a struct with the given field names. Non-column values become literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def stack(structs: Iterable[Column]) -> Column:
    """Return a generator for ``select`` that emits one row per struct, with fields as columns."""
    return F.inline(F.array(*structs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def labelled_union(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with ``union_all``, prepending ``label_col`` to name each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
