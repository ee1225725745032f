"""Pack tokenized documents into as few fixed-length sequences as possible.

``tokenize_and_chunk`` splits documents into pieces, ``pack_pieces`` assigns the pieces to
sequences, and ``assemble_sequences`` concatenates their token ids. Only the length histogram is
collected to the driver; the resulting plan gives the position of the n-th piece of each length.
Pieces are ranked without their token ids, which are written once and shuffled once, in the join
with their assignments.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.core.literals import create_literal_df
from rostermill.core.scratch import materialize
from rostermill.llm.packing_plan import MAX_CAPACITY, PackingPattern, plan_sequences
from rostermill.llm.shuffles import frees_shuffles
from rostermill.llm.tasks import small_batches
from rostermill.llm.tokens import ID_TYPE, token_ids
from rostermill.operators.ordering import SlicedWindow

SEQUENCE_CAPACITY = 2048

_SLOT_SCHEMA = "length long, first_rank long, last_rank long, each long, sequence long, offset long"


def tokenize_and_chunk(
    docs: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    tokenizer_path: str | None = None,
    eos_token_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split the result into pieces.

    Returns the columns ``key``, ``piece``, ``start``, ``length`` and ``ids``. Only documents longer
    than ``capacity`` are split: the first piece holds the remainder, and all others are full.
    ``ids`` holds little-endian unsigned 32-bit integers. Null or empty text yields only the EOS
    token. Rows with a null or duplicate key are processed normally, and other columns are not read.
    """
    eos_bytes = F.lit(np.array([eos_token_id], ID_TYPE).tobytes())
    ids = F.concat(token_ids(docs.sparkSession, text, tokenizer_path), eos_bytes)
    tokenized = docs.select(F.col(key).alias("key"), ids.alias("ids"))
    tokenized = tokenized.withColumn(
        "total", F.expr(f"length(ids) DIV {ID_TYPE.itemsize}")
    )
    end_offsets = F.sequence(
        (F.col("total") - 1) % capacity + 1, "total", F.lit(capacity)
    )
    pieces = tokenized.select(
        "key", "ids", F.posexplode(end_offsets).alias("piece", "stop")
    )
    start = F.greatest(F.col("stop") - capacity, F.lit(0))
    length = F.col("stop") - start
    sliced_ids = F.substring(
        "ids", start * ID_TYPE.itemsize + 1, length * ID_TYPE.itemsize
    )
    output_cols = (key, "piece", "start", "length", "ids")
    return pieces.select("key", "piece", start, length, sliced_ids).toDF(*output_cols)


@frees_shuffles
def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Pack rows by ``length``, adding a zero-based ``sequence_id`` and a contiguous ``offset``.

    All rows, including duplicates, and all columns are preserved, except that existing
    ``sequence_id`` and ``offset`` columns are replaced. Both are null if the length is null or not
    between 1 and ``capacity``. Pieces of equal length are ordered by row hash, so the result is
    deterministic. Empty input produces an empty result.
    """
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"The capacity must be from 1 to {MAX_CAPACITY}")
    payload = pieces.drop("sequence_id", "offset")
    length = F.when(F.col("length").between(1, capacity), F.col("length").cast("long"))
    rows = payload.select(length.alias("length"), F.struct("*").alias("row"))
    # The generated row ids are stable only once materialized.
    sort_keys = {
        "draw": F.xxhash64(F.to_json("row")),
        "row_id": F.monotonically_increasing_id(),
    }
    with small_batches(pieces.sparkSession):
        # Token ids leave most of their 32 bits unused, which Snappy compresses poorly.
        rows = materialize(rows.withColumns(sort_keys), compression="zstd")

    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in rows.groupBy("length").count().dropna().collect():
        histogram[length] = count
    # The plan's size is bounded by the capacity, so it is safe to broadcast.
    slots = create_literal_df(
        pieces.sparkSession, _iter_slots(plan_sequences(histogram)), _SLOT_SCHEMA
    )

    window = SlicedWindow(order=list(sort_keys), by=["length"])
    ranked = window.running_total(window.slice(rows.drop("row")), F.lit(1), "rank")
    join_condition = (ranked["length"] == slots["length"]) & F.expr(
        "rank BETWEEN first_rank AND last_rank"
    )
    joined = ranked.join(F.broadcast(slots), join_condition, "left").drop(
        slots["length"]
    )
    assignments = joined.selectExpr(
        "row_id",
        "sequence + (rank - first_rank) DIV each AS sequence_id",
        "offset + (rank - first_rank) % each * length AS offset",
    )
    return rows.join(assignments, "row_id").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the piece ``offsets`` for attention masks."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = F.reduce(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", concatenated_ids.alias("ids"), offsets)


def _iter_slots(plan: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one slot row per run of each pattern, with its rank range and start position."""
    assigned, sequence_id = Counter(), 0
    for runs, repeats in plan:
        offset = 0
        for length, count in runs:
            yield length, assigned[length] + 1, assigned[
                length
            ] + count * repeats, count, sequence_id, offset
            assigned[length] += count * repeats
            offset += count * length
        sequence_id += repeats
