"""Join helpers for large tables and skewed keys."""

import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.core.scratch import materialize

# Maximum batch size, in rows, for broadcasting the 8-byte hashes of its keys.
MAX_BROADCAST_KEYS = 1_000_000

_HASH_BYTES = 8


def is_large(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` exceeds the broadcast threshold or is unknown.

    Uses plan statistics and does not scan any rows.
    """
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    return _estimated_bytes(df) > _in_bytes(threshold)


def _estimated_bytes(df: DataFrame) -> float:
    [[plan]] = df.sparkSession.sql(
        "EXPLAIN COST SELECT * FROM {rows}", rows=df
    ).collect()
    size_match = re.search(r"Statistics\(sizeInBytes=([^,)]+)", plan)
    return _in_bytes(size_match[1]) if size_match else math.inf


def _in_bytes(size: str) -> float:
    """Parse a Spark plan or config size into bytes, e.g. '9.2 KiB', '1.3E+21 B', '10m' or '-1'."""
    number, unit = re.fullmatch(
        r"(.+?) ?([KMGTPE]?)I?B?", size.strip().upper()
    ).groups()
    return float(number) * 1024 ** ["", *"KMGTPE"].index(unit)


def prefilter_by_keys(
    target_df: DataFrame, keys_df: DataFrame, count: Callable[[], int] | None = None
) -> DataFrame:
    """Prefilter ``target_df`` to the keys in ``keys_df``. Some unmatched rows may remain.

    Outer and anti joins cannot broadcast their left side, so even a tiny batch would shuffle the
    entire target table. If the batch's row count is small, its key hashes are broadcast instead
    and the table is only scanned. If the batch is large, or the hashes would be larger than the
    table they filter, the table is returned unchanged.

    Args:
        count: returns an upper bound on the row count of ``keys_df``, to avoid counting it.
    """
    if not is_large(target_df.select(*keys_df.columns)):
        return target_df
    num_keys = (count or keys_df.count)()
    if num_keys > MAX_BROADCAST_KEYS or num_keys * _HASH_BYTES > _estimated_bytes(
        target_df
    ):
        return target_df
    key_hash = F.xxhash64(
        *(F.col(c).try_cast(target_df.schema[c].dataType) for c in keys_df.columns)
    )
    hashes = F.broadcast(keys_df.select(key_hash.alias("_hash")))
    return target_df.join(hashes, key_hash == F.col("_hash"), "left_semi")


def flag_key_exists(
    rows: DataFrame, parent_df: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a flag ``name`` for whether ``key`` exists in ``parent_df``, where it must be unique."""
    joined_df = rows.join(parent_df.select(key, F.lit(True).alias(name)), key, "left")
    return joined_df.withColumn(name, F.col(name).isNotNull())


def join_null_safe(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join with null-safe equality, so null keys match each other as they do in ``groupBy``."""
    key_aliases = {name: f"_other_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(other.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_group_summary(
    rows: DataFrame, summary_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join per-group aggregates back to their rows in a way that tolerates skew.

    A window would process a hot group in a single task. So would a direct join with the aggregate,
    because adaptive query execution does not split a join that reuses an aggregate's partitioning.
    Once the summary is materialized, Spark broadcasts it if its actual size is under the broadcast
    threshold, and otherwise shuffles both sides and splits the skewed partitions.
    """
    return join_null_safe(rows, materialize(summary_df), on, how)
