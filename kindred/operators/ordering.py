"""Order-dependent numbering without a single-partition window.

``Window.orderBy(...)`` with no partition key pulls every row into one task.
These helpers number rows through a range partitioning instead: rows are
range-partitioned and sorted on the order key, the layout is frozen with a
reliable checkpoint (range bounds are sampled, so recomputing could move
rows), and each row's number is its partition's offset plus its position in
the partition.  Only one row per partition travels to the offsets table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kindred.session import checkpoint_dir

_PID, _MID, _OFF, _CNT = "_kd_pid", "_kd_mid", "_kd_off", "_kd_cnt"


def with_dense_index(df: DataFrame, order: list[str | Column], id_col: str,
                     num_partitions: int | None = None, start: int = 0) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... in ``order`` (ascending), independent of partitioning.

    Ties in ``order`` are broken arbitrarily, so give a unique order for a
    deterministic result.  Without ``num_partitions`` an adaptive session joins
    small neighbouring ranges, so a small table doesn't become many tiny tasks.
    """
    checkpoint_dir(df.sparkSession)
    ranges = order if num_partitions is None else [num_partitions, *order]
    ranged = (df.repartitionByRange(*ranges)
              .sortWithinPartitions(*order)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_MID, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias(_CNT))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    # At most one row per partition: a bounded table, safe to broadcast.
    offsets = counts.select(_PID, F.coalesce(F.sum(_CNT).over(before), F.lit(0)).alias(_OFF))
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (ranged.join(F.broadcast(offsets), _PID)
            .withColumn(id_col, (F.lit(start) + F.col(_OFF) + local).cast("long"))
            .drop(_PID, _MID, _OFF))


def rank_within_group(df: DataFrame, group: list[str], order: list[str], rank_col: str,
                      chunk_rows: int = 1 << 20) -> DataFrame:
    """1-based rank of each row inside its ``group`` by ``order``, safe for hot groups.

    A plain ``row_number().over(Window.partitionBy(group))`` sends a hot group
    to one task.  Here rows first get a global dense position, by which
    :func:`rank_by_position` then ranks them.
    """
    pos = "_kd_pos"
    return rank_by_position(with_dense_index(df, order, pos), group, pos, rank_col, chunk_rows).drop(pos)


def rank_by_position(df: DataFrame, group: list[str], position: str, rank_col: str,
                     chunk_rows: int = 1 << 20) -> DataFrame:
    """1-based rank of each row inside its ``group`` by a dense ``position`` that the rows already have.

    The position cuts each group into chunks of at most ``chunk_rows`` rows;
    ranks are computed per chunk and shifted by the sizes of the group's
    earlier chunks.
    """
    chunk, cnt, off = "_kd_chunk", "_kd_ccnt", "_kd_coff"
    indexed = df.withColumn(chunk, F.floor(F.col(position) / chunk_rows))
    sizes = indexed.groupBy(*group, chunk).agg(F.count(F.lit(1)).alias(cnt))
    earlier = Window.partitionBy(*group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, chunk, F.coalesce(F.sum(cnt).over(earlier), F.lit(0)).alias(off))
    in_chunk = Window.partitionBy(*group, chunk).orderBy(position)
    return (indexed.join(offsets, [*group, chunk])
            .withColumn(rank_col, (F.col(off) + F.row_number().over(in_chunk)).cast("long"))
            .drop(chunk, off))
