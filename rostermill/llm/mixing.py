"""Mixing sources to target weights, in built-in expressions only.

1. ``source_targets`` turns weights and a budget into a number of tokens per source.
2. Each source's documents are laid end to end and cut into blocks of one length.
3. Every slot of every output shard draws a source, which gives multinomial counts per shard.
4. A source's n-th slot takes the block that a keyed permutation maps n to. Each pass over the
   source, an *epoch*, has its own permutation, so no block repeats before all have been used.
5. Slots are joined with blocks by index.

No table of sources, shards or blocks is collected, and a source of any size spans many tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostermill.core.parallel import run_concurrently
from rostermill.core.scratch import materialize
from rostermill.functions.draws import KeyedRandom
from rostermill.llm.shuffles import frees_shuffles
from rostermill.operators.joins import join_group_summary, join_null_safe
from rostermill.operators.ordering import SlicedWindow

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_ROUNDS = 64
_TICKETS_PER_PAGE = 256


def word_count(text: Column | str) -> Column:
    """The number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def compute_source_targets(
    sources: DataFrame, budget_ratio: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    The sources share ``budget_ratio`` times all sizes by weight. A target stops at ``max_epochs``
    times its source's size, and the excess is shared out again. A source whose weight is null or
    not positive gets 0.
    """
    sources = materialize(sources.drop("target"))
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.coalesce("source_size", F.lit(0)) * float(max_epochs)
    per_weight = 0.0
    while True:
        is_full = weight * per_weight >= cap
        spare = F.col("source_size") * float(budget_ratio) - F.when(
            is_full, cap
        ).otherwise(0)
        [raised] = sources.agg(
            F.try_divide(F.sum(spare), F.sum(F.when(~is_full, weight)))
        ).first()
        if raised is None or raised <= per_weight:
            return sources.withColumn("target", F.least(weight * per_weight, cap))
        per_weight = raised


@frees_shuffles
def mix_blocks(
    docs: DataFrame,
    targets: DataFrame,
    block_length: int = 2048,
    blocks_per_shard: int = 256,
    seed: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """Which tokens of which document fill each slot of the output shards.

    Returns a row per document and drawn block: ``shard``, ``slot``, ``source``, ``epoch``,
    ``block``, the document's ``key`` and ``size``, the ``start`` and ``length`` of the span within
    the document, and its ``offset`` in the block. ``position`` is where the document begins in
    its source, which tells apart rows that are equal in all else.

    Each source gives exactly its target, rounded to a whole token. To that end a source stops
    drawing at its target, what the draws left short fills closing shards, and a source's last
    block may be short. Reruns agree under any partitioning.

    Args:
        docs: ``key``, ``source`` and ``size`` in tokens; no other column is read. It is scanned
            more than once. A null source is a source, rows with null or repeated keys are
            documents like any other, and a row without a positive size gives nothing.
        targets: one row per ``source`` with its ``target``. A source without one gives nothing.
    """
    sized = docs.select(F.col(key).alias("key"), "source", "size").filter("size > 0")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    quotas = targets.select("source", F.round("target").cast("long").alias("quota"))
    quotas = join_null_safe(sizes, quotas.filter("quota > 0"), ["source"], "inner")
    slots, spans = run_concurrently(
        docs.sparkSession,
        lambda: _sample_slots(quotas, block_length, blocks_per_shard, seed),
        lambda: _split_into_blocks(sized, block_length, seed),
    )
    length = F.least("length", F.col("wanted") - F.col("offset"))
    filled = join_null_safe(slots, spans, ["source", "block"], "inner").withColumn(
        "length", length
    )
    place = ("shard", "slot", "source", "epoch", "block")
    span = (F.col("key").alias(key), "size", "position", "start", "length", "offset")
    return filled.filter("length > 0").select(*place, *span)


def count_sampled_tokens(
    docs: DataFrame, spans: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """For each row given to ``mix_blocks``: ``key``, ``source``, ``size`` and the tokens ``taken``.

    All epochs count, and a row that the mix does not reach has 0. Rows with a null or repeated key
    each have their own count.
    """
    document = (key, "source", "size")
    sums = spans.groupBy(*document, "position").agg(F.sum("length").alias("taken"))
    reached = materialize(sums.drop("position"))
    unreached = docs.select(*document).exceptAll(reached.select(*document))
    return reached.union(unreached.withColumn("taken", F.lit(0)))


def reconstruct_sampled_documents(
    docs: DataFrame, spans: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """A mix that was drawn in words, as documents again: one row per document and epoch.

    A document that is taken whole is unchanged. Of any other, ``text`` keeps the taken words with
    the white space after each. ``key`` must tell different rows apart; each copy of a repeated
    row is a document of its own.
    """
    span = F.struct("start", "length")
    takes = spans.groupBy(F.col(key).alias("key"), "position", "epoch").agg(
        F.sort_array(F.collect_list(span)).alias("spans"),
        (F.sum("length") < F.max("size")).alias("is_cut"),
    )
    rows = _deduplicate_by_key(
        docs.select(F.col(key).alias("key"), F.struct("*").alias("row"))
    )
    whole = F.col("row")[text]
    words = F.regexp_extract_all(whole, F.lit(rf"{WORD_PATTERN}[\x20\x09-\x0D]*"), 0)
    joined = join_group_summary(rows, takes, ["key"], "inner")
    joined = joined.withColumn("words", F.when(F.col("is_cut"), words))
    parts = F.transform(
        "spans", lambda it: F.slice("words", it["start"] + 1, it["length"])
    )
    kept = F.when(F.col("is_cut"), F.array_join(F.flatten(parts), "")).otherwise(whole)
    return joined.select(F.col("row").withField(text, kept).alias("row")).select(
        "row.*"
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Where a pseudorandom permutation of ``0..size - 1``, chosen by ``key``, takes ``index``.

    This is the swap-or-not shuffle of Hoang, Morris and Rogaway (CRYPTO 2012), which works for
    any size and needs no table.
    """

    def swap_or_not(place: Column, number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, number), size) - place, size)
        swaps = F.xxhash64(key, number, F.greatest(place, partner)) < 0
        return F.when(swaps, partner).otherwise(place)

    return F.reduce(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _deduplicate_by_key(rows: DataFrame) -> DataFrame:
    """One row of each ``key``. Only the rows whose key repeats are grouped."""
    repeated = materialize(
        rows.groupBy("key").count().filter("count > 1").select("key")
    )
    if repeated.isEmpty():
        return rows
    copies = join_null_safe(rows, repeated, ["key"], "left_semi").dropDuplicates(
        ["key"]
    )
    return join_null_safe(rows, repeated, ["key"], "left_anti").union(copies)


def _with_exclusive_prefix_sum(
    df: DataFrame, window: SlicedWindow, amount: str
) -> DataFrame:
    """Add ``preceding``, the sum of ``amount`` over the earlier rows of the window's group."""
    summed = window.finish(
        window.running_total(window.slice(df), F.col(amount), "preceding")
    )
    return summed.withColumn("preceding", F.col("preceding") - F.col(amount))


def _split_into_blocks(sized: DataFrame, block_length: int, seed: int) -> DataFrame:
    """The span of each document in each block of its source, with documents in random order."""
    shuffled = sized.withColumn("draw", KeyedRandom(F.col("key"), seed).bits("order"))
    laid = _with_exclusive_prefix_sum(
        shuffled, SlicedWindow(["draw", "key", "size"], ["source"]), "size"
    )
    blocks = f"sequence(preceding DIV {block_length}, (preceding + size - 1) DIV {block_length})"
    spans = laid.withColumn("block", F.explode(F.expr(blocks)))
    block_start = F.col("block") * block_length - F.col("preceding")
    start = F.greatest(block_start, F.lit(0))
    return spans.select(
        "source",
        "block",
        "key",
        "size",
        F.col("preceding").alias("position"),
        start.alias("start"),
        (F.least(block_start + block_length, "size") - start).alias("length"),
        (start - block_start).alias("offset"),
    )


def _sample_slots(
    quotas: DataFrame, block_length: int, shard_size: int, seed: int
) -> DataFrame:
    """Each slot's source, epoch and block, and how many tokens the source still ``wanted``."""

    def blocks_for(tokens: str) -> str:
        return f"(({tokens} + {block_length - 1}) DIV {block_length})"

    per_epoch = blocks_for("source_size")
    draws = f"quota DIV source_size * {per_epoch} + {blocks_for('quota % source_size')}"
    quotas = quotas.withColumn("draws", F.expr(draws))
    quotas = materialize(
        _with_exclusive_prefix_sum(quotas, SlicedWindow(["source"]), "draws")
    )

    shards = _assign_shards(quotas, shard_size, seed)
    drawn = shards.withColumns(
        {
            "epoch": F.expr(f"draw DIV {per_epoch}"),
            "place": F.expr(f"draw % {per_epoch}"),
        }
    )
    # The short block at the end of a source stays last in each epoch.
    place = F.col("place")
    full_blocks = F.expr(f"source_size DIV {block_length}")
    epoch_key = KeyedRandom(F.struct("source", "epoch"), seed).bits("permutation")
    block = F.when(
        place < full_blocks, permute_index(place, full_blocks, epoch_key)
    ).otherwise(place)
    in_shard = Window.partitionBy("shard").orderBy(F.xxhash64(epoch_key, place))
    return drawn.select(
        "shard",
        (F.row_number().over(in_shard) - 1).alias("slot"),
        "source",
        "epoch",
        block.alias("block"),
        F.expr(f"quota - epoch * source_size - place * {block_length}").alias("wanted"),
    )


def _assign_shards(quotas: DataFrame, shard_size: int, seed: int) -> DataFrame:
    """Each source's draws, numbered from 0, with their ``shard``."""
    total = quotas.agg(F.sum("draws")).first()[0] or 0
    counts = _sample_multinomial_counts(quotas, total, shard_size, seed)
    drawn = counts.groupBy("source").agg(F.sum("count").alias("drawn"))
    short = (
        join_null_safe(quotas, drawn, ["source"])
        .fillna(0, ["drawn"])
        .filter("drawn < draws")
    )
    short = materialize(short)
    shortfall = short.agg(F.expr("sum(draws - drawn)")).first()[0] or 1

    runs = _with_exclusive_prefix_sum(
        counts, SlicedWindow(["shard"], ["source"]), "count"
    )
    runs = join_null_safe(runs, quotas.drop("preceding"), ["source"]).filter(
        "preceding < draws"
    )
    in_run = "explode(sequence(preceding, least(preceding + count, draws) - 1)) AS draw"
    closing = short.selectExpr("*", "explode(sequence(drawn, draws - 1)) AS draw")
    first = -(-total // shard_size)
    more = -(-shortfall // shard_size)
    shard = KeyedRandom(F.struct("source", "draw"), seed).integer(
        "closing", first, first + more - 1
    )
    columns = ("source", "source_size", "quota", "shard")
    closing = closing.withColumn("shard", shard).select(*columns, "draw")
    return runs.selectExpr(*columns, in_run).union(closing)


def _sample_multinomial_counts(
    quotas: DataFrame, total: int, shard_size: int, seed: int
) -> DataFrame:
    """The ``count`` per shard and source. Each slot draws a ticket; a source holds one per draw."""
    tickets = quotas.sparkSession.range(total).select(
        F.expr(f"id DIV {shard_size}").alias("shard"),
        KeyedRandom(F.col("id"), seed)
        .integer("source", 0, max(total, 1) - 1)
        .alias("ticket"),
    )
    per_page = _TICKETS_PER_PAGE
    pages = f"explode(sequence(preceding DIV {per_page}, (preceding + draws - 1) DIV {per_page}))"
    holds = f"page = ticket DIV {per_page} AND ticket BETWEEN preceding AND preceding + draws - 1"
    winners = tickets.join(quotas.withColumn("page", F.expr(pages)), F.expr(holds))
    return materialize(winners.groupBy("shard", "source").count())
