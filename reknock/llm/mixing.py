"""Mix sources to target weights using proportionate-fair (Pfair) scheduling.

Each source is shuffled and split into equal-sized blocks. For a source of weight ``w``, block ``j``
(zero-based) is released at slot ``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``. Each
slot takes the released block with the earliest deadline. This meets every deadline (Baruah et al.,
"Proportionate progress", 1996), so in every prefix each source is less than one block from its
target share. With integer shares the schedule is periodic, so a single period is precomputed and
each block's slot is derived from it arithmetically. Weights without a short period are not rounded
to produce one: their blocks are scheduled individually, using only the source sizes.
"""

import heapq
import math
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reknock.llm.corpus import unique_column_name
from reknock.sources.scratch import materialize

MAX_SOURCES = 10_000
MAX_PERIOD = 100_000

# Cumulative sums are computed per slice so that no single task has to sort a large source. There
# are at most _MAX_SLICES + MAX_SOURCES slices across all sources.
_ROWS_PER_SLICE = 64
_MAX_SLICES = 500_000

_BLOCKS_PER_BATCH = 2**16

Source = str | None
Share = int | Fraction


def mix_sources(
    documents: DataFrame,
    weights: Mapping[Source, float] | None = None,
    size: Column | None = None,
    block_size: int = 16_384,
    seed: int = 0,
    name: str = "mix",
) -> DataFrame:
    """Add the mixing schedule as struct column ``name``, replacing any column with that name.

    The struct holds the row's ``size`` and ``offset`` in its shuffled source, the ``block`` it
    starts in, the source's ``weight``, the block's ``release``, ``deadline`` and ``slot``, and
    ``selected``. The mix consists of the selected rows ordered by slot and offset. It ends at the
    first slot assigned to an exhausted source, since the weights cannot be maintained beyond that.

    A null ``source`` is treated as a regular source, and duplicate rows are each scheduled. Rows
    from a source with no weight have a null slot and are not selected. An empty DataFrame produces
    no rows. Raises ``ValueError`` if there are more than ``MAX_SOURCES`` sources.

    Args:
        weights: Relative weight of each source, defaulting to ``tempered_weights``. Weights for
            sources absent from the data are ignored; the rest are applied exactly.
        size: The per-row quantity that the weights apply to, defaulting to the byte length of
            ``text``. Each row counts as at least 1.
        block_size: Block size, in the same units as ``size``.
    """
    size = F.greatest(F.octet_length("text") if size is None else size, F.lit(1)).cast(
        "long"
    )
    rows = documents.select(
        F.struct("*").alias("row"),
        F.array(F.col("source").cast("string")).alias("key"),
        size.alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot"),
    )
    metadata_df = materialize(rows.drop("row"))
    totals = (
        metadata_df.groupBy("key")
        .agg(F.count("*"), F.sum("size"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources; group them first")
    n_rows = {key[0]: count for key, count, _ in totals}
    n_blocks = {key[0]: -(-total // block_size) for key, _, total in totals}
    weights = tempered_weights(n_blocks) if weights is None else weights
    sources = sorted(n_blocks, key=lambda source: (source is None, source))
    shares = weights_to_shares({source: weights.get(source, 0) for source in sources})

    offsets_df = _with_offsets(rows, metadata_df, n_rows).withColumn(
        "block", F.expr(f"`offset` div {block_size}")
    )
    fields = [
        "size",
        "offset",
        "block",
        "weight",
        "release",
        "deadline",
        "slot",
        "selected",
    ]
    input_cols = [
        F.col("row")[c].alias(c) for c in documents.columns if c.lower() != name.lower()
    ]
    is_periodic = all(share.denominator == 1 for share in shares.values())
    with_slots = _with_periodic_slots if is_periodic else _with_explicit_slots
    return with_slots(offsets_df, shares, n_blocks).select(
        *input_cols, F.struct(*fields).alias(name)
    )


def select_mixed_documents(documents: DataFrame, **mix_options) -> DataFrame:
    """Return the rows selected by ``mix_sources`` in mix order, with their columns unchanged."""
    name = unique_column_name(documents, "mix")
    mix_col = F.col(name)
    selected_df = mix_sources(documents, name=name, **mix_options).filter(
        mix_col["selected"]
    )
    return selected_df.orderBy(mix_col["slot"], mix_col["offset"]).drop(name)


def tempered_weights(
    sizes: Mapping[Source, int], exponent: float = 0.5
) -> dict[Source, int]:
    """Compute weights that fully use sources up to the mean size and downsample larger ones.

    A larger source of ``n`` times the mean size is weighted as ``n ** exponent`` times the mean.
    """
    mean = sum(sizes.values()) / max(len(sizes), 1)
    damped = {
        source: mean * (size / mean) ** exponent for source, size in sizes.items()
    }
    return {
        source: min(size, math.ceil(damped[source])) for source, size in sizes.items()
    }


def weights_to_shares(weights: Mapping[Source, float]) -> dict[Source, Share]:
    """Convert weights to the smallest integers with the same ratio, dropping zero weights.

    If their sum exceeds ``MAX_PERIOD``, return exact fractions that sum to ``MAX_PERIOD`` instead.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    exact_weights = {
        source: Fraction(str(weight)) for source, weight in weights.items() if weight
    }
    total = sum(exact_weights.values())
    ratios = {source: weight / total for source, weight in exact_weights.items()}
    period = min(
        MAX_PERIOD, math.lcm(*(ratio.denominator for ratio in ratios.values()))
    )
    return {source: ratio * period for source, ratio in ratios.items()}


def earliest_deadline_first(shares: list[int]) -> list[list[int]]:
    """Return the slots assigned to each source in one period. Ties go to the earlier source."""
    period = sum(shares)
    slots: list[list[int]] = [[] for _ in shares]
    unreleased = [(0, source) for source in range(len(shares))]
    released = []
    for slot in range(period):
        while unreleased and unreleased[0][0] <= slot:
            _, source = heapq.heappop(unreleased)
            deadline = -(-(len(slots[source]) + 1) * period // shares[source])
            heapq.heappush(released, (deadline, source))
        _, source = heapq.heappop(released)
        slots[source].append(slot)
        heapq.heappush(
            unreleased, (len(slots[source]) * period // shares[source], source)
        )
    return slots


def schedule_blocks(shares: list[Share], n_blocks: list[int]) -> Iterator[tuple]:
    """Yield ``(source, block, release, deadline, slot, selected)`` for each block.

    Uses the same policy as ``earliest_deadline_first`` and keeps only one block per source in
    memory. After the mix ends, exhausted sources are assigned no further slots.
    """
    total = sum(shares)
    strides = [Fraction(total, share).as_integer_ratio() for share in shares]
    unreleased = [(0, source, 0) for source in range(len(shares))]
    released = []
    slot, selected = 0, True
    while unreleased or released:
        if not released:
            slot = max(slot, unreleased[0][0])
        while unreleased and unreleased[0][0] <= slot:
            release, source, block = heapq.heappop(unreleased)
            period, share = strides[source]
            heapq.heappush(
                released, (-(-(block + 1) * period // share), source, block, release)
            )
        deadline, source, block, release = heapq.heappop(released)
        if block < n_blocks[source]:
            yield source, block, release, deadline, slot, selected
            period, share = strides[source]
            heapq.heappush(
                unreleased, ((block + 1) * period // share, source, block + 1)
            )
        else:
            selected = False
        slot += 1


def _with_offsets(
    rows: DataFrame, metadata_df: DataFrame, n_rows: Mapping[Source, int]
) -> DataFrame:
    """Add ``offset``: the total size of the source's preceding rows in hash (``lot``) order."""
    rows_per_slice = max(_ROWS_PER_SLICE, -(-sum(n_rows.values()) // _MAX_SLICES))
    slice_counts = {source: n // rows_per_slice + 1 for source, n in n_rows.items()}
    slice_counts_df = _build_source_lookup(
        rows.sparkSession, slice_counts, "n_slices", pa.int64()
    )

    def with_slice(df: DataFrame) -> DataFrame:
        unsigned_hash = F.shiftright("lot", 32) + 2**31
        df = df.join(F.broadcast(slice_counts_df), "key")
        return df.withColumn(
            "slice", F.shiftright(unsigned_hash * F.col("n_slices"), 32)
        )

    def sum_preceding_sizes(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - F.col("size")

    slice_offsets_df = (
        with_slice(metadata_df)
        .groupBy("key", "slice")
        .agg(F.sum("size").alias("size"))
        .select("key", "slice", sum_preceding_sizes("slice", "key").alias("base"))
    )
    return (
        with_slice(rows)
        .join(F.broadcast(slice_offsets_df), ["key", "slice"])
        .withColumn(
            "offset", F.col("base") + sum_preceding_sizes("lot", "key", "slice")
        )
    )


def _with_periodic_slots(
    rows: DataFrame, shares: Mapping[Source, Share], n_blocks: Mapping[Source, int]
) -> DataFrame:
    int_shares = {source: int(share) for source, share in shares.items()}
    spark = rows.sparkSession
    period = sum(int_shares.values())
    slots = dict(zip(shares, earliest_deadline_first(list(int_shares.values()))))

    def get_first_unfilled_slot(source: Source) -> int:
        n_periods, slot_idx = divmod(n_blocks[source], int_shares[source])
        return n_periods * period + slots[source][slot_idx]

    end_slot = min(map(get_first_unfilled_slot, shares), default=0)
    slots_df = _build_source_lookup(spark, slots, "slots", pa.list_(pa.int64()))
    slots_df = slots_df.select("key", F.posexplode("slots").alias("turn", "slot"))
    return (
        rows.join(
            F.broadcast(_build_source_lookup(spark, int_shares, "share", pa.int64())),
            "key",
            "left",
        )
        .withColumn("cycle", F.lit(period))
        .withColumn("turn", F.col("block") % F.col("share"))
        .join(F.broadcast(slots_df), ["key", "turn"], "left")
        .withColumns(
            {
                "weight": F.zeroifnull(F.try_divide("share", "cycle")),
                "release": F.expr("block * cycle div share"),
                "deadline": F.expr("((block + 1) * cycle + share - 1) div share"),
                "slot": F.expr("(block div share) * cycle + slot"),
            }
        )
        .withColumn("selected", (F.col("slot") < end_slot).eqNullSafe(True))
    )


def _with_explicit_slots(
    rows: DataFrame, shares: Mapping[Source, Share], n_blocks: Mapping[Source, int]
) -> DataFrame:
    spark = rows.sparkSession
    total = sum(shares.values())
    bigint_cols = ["source_no", "block", "release", "deadline", "slot"]

    def generate_schedule(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = schedule_blocks(
            list(shares.values()), [n_blocks[source] for source in shares]
        )
        for batch in batched(blocks, _BLOCKS_PER_BATCH):
            yield pa.record_batch(
                list(map(pa.array, zip(*batch))), [*bigint_cols, "selected"]
            )

    schema = ", ".join(
        [*(f"{name} bigint" for name in bigint_cols), "selected boolean"]
    )
    schedule_df = materialize(
        spark.range(1, numPartitions=1).mapInArrow(generate_schedule, schema)
    )
    source_info = {
        source: (i, float(shares[source] / total)) for i, source in enumerate(shares)
    }
    struct_type = pa.struct({"source_no": pa.int64(), "weight": pa.float64()})
    sources_df = _build_source_lookup(spark, source_info, "part", struct_type).select(
        "key", "part.*"
    )
    return (
        rows.join(F.broadcast(sources_df), "key", "left")
        .join(schedule_df, ["source_no", "block"], "left")
        .fillna({"weight": 0.0, "selected": False})
    )


def _build_source_lookup(
    spark: SparkSession,
    values: Mapping[Source, object],
    column: str,
    dtype: pa.DataType,
) -> DataFrame:
    """Build a small lookup table with one row per source.

    The join key ``key`` wraps the source in an array so that null sources also match.
    """
    keys = pa.array([[source] for source in values], pa.list_(pa.string()))
    return spark.createDataFrame(
        pa.table({"key": keys, column: pa.array(values.values(), dtype)})
    )
