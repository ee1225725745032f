"""Random sampling with an exact sample size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.functions.draws import KeyedRandom
from rostermill.operators.quantiles import value_at_rank


def flag_exact_sample(
    df: DataFrame, key: str, fraction: float, seed: int, output_col: str
) -> DataFrame:
    """Flag a uniform random sample of exactly ``round(fraction * n)`` rows in ``output_col``.

    ``df.sample`` guarantees neither an exact count nor reproducible rows. Here each row gets a
    deterministic random score from its unique integer ``key``, and the lowest scores are
    selected. Finding the threshold takes a few scans of the key and does not shuffle the rows.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must be between 0 and 1, not {fraction}")
    sample_size = round(df.count() * fraction)
    if sample_size == 0:
        return df.withColumn(output_col, F.lit(False))
    random_score = KeyedRandom(F.col(key).cast("long"), seed).bits("ticket")
    threshold = value_at_rank(
        df.select(random_score.alias("ticket")), "ticket", sample_size - 1
    )
    return df.withColumn(output_col, random_score <= threshold)
