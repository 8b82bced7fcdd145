"""Duplicate detection, offset gaps and consumer lag for an ingested message log.

A record is identified by topic, partition and offset. A consumer that restarts between commits
receives duplicates, and one that commits before processing can skip records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    col,
    count,
    expr,
    inline,
    min_by,
    struct,
)

from gaugeline.functions import measures as M
from gaugeline.operators.scan import PrefixScan
from gaugeline.plans.hot_keys import HotKeys
from gaugeline.plans.lookups import join_lookup
from gaugeline.plans.sizing import is_small, reusable

PARTITION_KEY = ("topic", "partition_id")
POSITION_KEY = (*PARTITION_KEY, "log_offset")

# Offsets are dense, so each block of 64 is packed into a single bitmap before any shuffle.
_OFFSET_BLOCK_EXPR = "log_offset & -64 AS _block"
_OFFSET_BITMAP_EXPR = "bit_or(shiftleft(1L, int(log_offset & 63))) AS _bits"


def drop_redelivered(
    log: DataFrame, key_cols: Sequence[str] = POSITION_KEY
) -> DataFrame:
    """Deduplicate records, keeping the first delivery and adding a ``deliveries`` count."""
    value_cols = [name for name in log.columns if name not in key_cols]
    first_delivery = min_by(struct(*value_cols), "seq").alias("_first")
    # This is a sort-based aggregate, which is fastest with the highest-cardinality column first.
    records = log.groupBy(*reversed(key_cols)).agg(
        first_delivery, count("*").alias("deliveries")
    )
    return records.select(*key_cols, "_first.*", "deliveries")


def flag_redelivered(log: DataFrame, seen_runs: DataFrame | None = None) -> DataFrame:
    """Add ``is_redelivered``, true if the record arrived at a lower ``seq`` or falls within ``seen_runs``.

    ``seen_runs`` holds previously seen offset ranges, as returned by :func:`offset_runs`.
    """
    rows = log.withColumn("_last", col("log_offset"))
    if seen_runs is not None:
        # A run has a null seq, so it sorts before the deliveries of its first offset.
        runs = seen_runs.withColumnsRenamed(
            {"first_offset": "log_offset", "last_offset": "_last"}
        )
        rows = rows.unionByName(runs, allowMissingColumns=True)
    order = ["log_offset", "seq"]
    scan = PrefixScan(PARTITION_KEY, order, before={"_reached": M.max_measure("_last")})
    deliveries = scan.apply(rows, hot=HotKeys.find(log, PARTITION_KEY, order)).filter(
        "seq IS NOT NULL"
    )
    return deliveries.select(
        *log.columns, expr("coalesce(log_offset <= _reached, false) AS is_redelivered")
    )


def offset_runs(log: DataFrame, seen_runs: DataFrame | None = None) -> DataFrame:
    """Merge the offsets in ``log`` and ``seen_runs`` into maximal contiguous ranges.

    Each range spans ``first_offset`` to ``last_offset``, inclusive.
    """
    runs = _runs_within_blocks(log)
    runs = reusable(runs if seen_runs is None else runs.unionByName(seen_runs))
    hot_keys = HotKeys.find(runs, PARTITION_KEY, "first_offset")
    order = ["first_offset", "last_offset"]
    scanned = PrefixScan(
        PARTITION_KEY, order, before={"_reached": M.max_measure("last_offset")}
    ).apply(runs, hot=hot_keys)
    run_start = M.max_measure(
        expr("if(_reached >= first_offset - 1, NULL, first_offset)")
    )
    labeled = PrefixScan(
        PARTITION_KEY, "first_offset", so_far={"_opening": run_start}, with_ties=True
    ).apply(scanned, hot=hot_keys)
    grouped = labeled.groupBy(*PARTITION_KEY, col("_opening").alias("first_offset"))
    return grouped.agg(F.max("last_offset").alias("last_offset"))


def align_seq_with_offsets(records: DataFrame) -> DataFrame:
    """Adjust the ``seq`` of broker records so that it increases with the offset within each partition.

    The timestamp is replaced by the partition's running maximum, so partitions still interleave by time.
    """
    with_offsets = records.withColumns(
        {"_partition": col("seq.partition"), "_offset": col("seq.offset")}
    )
    with_max_ts = PrefixScan(
        "_partition", "_offset", so_far={"_clock": M.max_measure("seq.timestamp")}
    ).apply(with_offsets)
    return with_max_ts.withColumn(
        "seq", col("seq").withField("timestamp", col("_clock"))
    ).select(*records.columns)


def find_offset_gaps(log: DataFrame) -> DataFrame:
    """Return the ranges of missing offsets between each partition's minimum and maximum offset.

    Log compaction and transaction markers also leave gaps, so a gap does not prove data loss.
    """
    scan = PrefixScan(
        PARTITION_KEY, "first_offset", before={"_reached": M.max_measure("last_offset")}
    )
    runs = scan.apply(
        reusable(_runs_within_blocks(log)), hot=HotKeys() if is_small(log) else None
    )
    return runs.filter("_reached + 1 < first_offset").selectExpr(
        *PARTITION_KEY,
        "_reached + 1 AS first_missing",
        "first_offset - 1 AS last_missing",
        "first_offset - _reached - 1 AS n_missing",
    )


def delivery_audit(log: DataFrame) -> DataFrame:
    """Count deliveries, distinct records, redeliveries, missing offsets and rewinds per partition.

    A rewind is a delivery whose offset is at most that of the previous delivery in the partition.
    """
    scan = PrefixScan(
        PARTITION_KEY, "seq", before={"_previous": M.latest("log_offset")}
    )
    measures = {
        "deliveries": M.count(),
        "first_offset": M.min_measure("log_offset"),
        "last_offset": M.max_measure("log_offset"),
        "rewinds": M.count(expr("log_offset <= _previous")),
    }
    return (
        scan.apply(log.select("seq", *POSITION_KEY))
        .groupBy(*PARTITION_KEY, expr(_OFFSET_BLOCK_EXPR))
        .agg(expr(_OFFSET_BITMAP_EXPR), *M.aggregate_columns(measures))
        .groupBy(*PARTITION_KEY)
        .agg(
            F.sum(bit_count("_bits")).alias("records"),
            *M.aggregate_columns(M.merged(measures)),
        )
        .selectExpr(
            *PARTITION_KEY,
            "deliveries",
            "records",
            "deliveries - records AS redelivered",
            "first_offset",
            "last_offset",
            "last_offset - first_offset - records + 1 AS missing",
            "rewinds",
        )
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """Return the ``committed_offset`` for each consumer group and partition.

    Uses the latest successful commit, even if it moved the offset back. Ties go to the largest offset.
    """
    latest_offset = F.max(struct("commit_time", "next_offset"))["next_offset"]
    successful_commits = commits.filter(col("next_offset").isNotNull())
    return successful_commits.groupBy("group_name", *PARTITION_KEY).agg(
        latest_offset.alias("committed_offset")
    )


def consumer_lag(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Compute each consumer group's offset lag for every partition of the topics it consumes.

    Lag is zero for a partition without a commit, because the group would start at the end offset.
    """
    committed_offsets = reusable(latest_commits(commits))
    end_offsets = log.groupBy(*PARTITION_KEY).agg(
        (F.max("log_offset") + 1).alias("end_offset")
    )
    subscriptions = committed_offsets.select("group_name", "topic").distinct()
    return (
        subscriptions.join(end_offsets, "topic")
        .join(committed_offsets, ["group_name", *PARTITION_KEY], "left")
        .selectExpr(
            "group_name",
            *PARTITION_KEY,
            "committed_offset",
            "end_offset",
            "greatest(end_offset - committed_offset, 0) AS offsets_behind",
        )
    )


def unconsumed_records(log: DataFrame, committed_offsets: DataFrame) -> DataFrame:
    """Return the deliveries at or after each consumer group's committed offset, once per group."""
    pending = join_lookup(log, committed_offsets, PARTITION_KEY).filter(
        "log_offset >= committed_offset"
    )
    return pending.drop("committed_offset")


def _runs_within_blocks(log: DataFrame) -> DataFrame:
    blocks = log.groupBy(*PARTITION_KEY, expr(_OFFSET_BLOCK_EXPR)).agg(
        expr(_OFFSET_BITMAP_EXPR)
    )
    first_offsets = _bitmap_to_offsets("_bits & ~shiftleft(_bits, 1)").alias(
        "first_offset"
    )
    last_offsets = _bitmap_to_offsets("_bits & ~shiftrightunsigned(_bits, 1)").alias(
        "last_offset"
    )
    return blocks.select(
        *PARTITION_KEY, inline(arrays_zip(first_offsets, last_offsets))
    )


def _bitmap_to_offsets(bitmap_expr: str) -> Column:
    set_bits_expr = (
        f"filter(sequence(0, 63), place -> getbit({bitmap_expr}, place) = 1)"
    )
    return expr(f"transform({set_bits_expr}, place -> _block + place)")
