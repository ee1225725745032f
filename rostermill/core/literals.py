"""Small DataFrames built from literal values."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str | StructType
) -> DataFrame:
    """Build a small DataFrame from literals, avoiding ``createDataFrame``'s Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = json.dumps(
        [dict(zip(struct.names, row, strict=True)) for row in rows], default=str
    )
    parsed = F.from_json(F.lit(records), ArrayType(struct), {"mode": "FAILFAST"})
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed))


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return create_literal_df(spark, [], schema).limit(0)
