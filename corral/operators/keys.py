"""Dense surrogate keys 1..n in a stated order, for tables of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corral.session import cut_lineage

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def number_rows(df: DataFrame, name: str, order_by: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Prepend ``name`` = 1..n in ``order_by`` order, ascending with NULLs last, strings by bytes.

    Rows are range-partitioned on the whole order, so that later columns split a hot leading
    value, and sorted within the partitions. Their places are stored, and each row's number is
    its place plus the rows of all earlier partitions. No task sees more than one partition.
    Rows equal in every column of the order get consecutive numbers in any order.

    ``df`` is read twice, once for the range bounds, so pass stored rows or a cheap plan.
    """
    order = [F.col(c).asc_nulls_last() for c in order_by]
    ranges = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    placed = ranges.sortWithinPartitions(*order).select(
        F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_place"), *df.columns
    )
    stored = cut_lineage(placed, "numbered-rows")
    sizes = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_place") - F.shiftleft(F.col("_part").cast("long"), _POSITION_BITS)
    # One row for each partition, a number that the session's settings bound.
    return stored.join(F.broadcast(before), "_part").select((F.col("_before") + place + 1).alias(name), *df.columns)


def row_fingerprint(columns: Sequence[str]) -> Column:
    """128 bits that stand for the values of several columns, to group equal rows without moving them.

    NULL does not change a hash, so where the NULLs are is hashed as well.
    """
    values = [F.col(c) for c in columns]
    return F.struct(*[F.xxhash64(F.lit(i), *values, *[v.isNull() for v in values]).alias(f"h{i}") for i in range(2)])


def bit_of(number: Column) -> Column:
    """A long with one bit set: the place of ``number`` among the 64 numbers that share ``number >> 6``."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), number.bitwiseAND(F.lit(63)).cast("int"))
