"""Standardizing specimens as they are delivered, from stored statistics of earlier deliveries.

Each delivery leaves one row of mergeable moments per measurement. A new delivery is scored
against all specimens delivered so far by merging those rows with its own, so specimens of
earlier deliveries are never read again and scores once given never change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corral.functions.tokens import sql_null_token_value
from corral.plans.specimens import DECIMAL_TEXT, sheet_values
from corral.sources.versions import VersionedTables

MEASURED: tuple[str, ...] = ("legs", "mass_g", "wingspan_cm", "lifespan_years")
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}\z"


def monthly_deliveries(sheet: DataFrame) -> DataFrame:
    """(specimen_id, delivery_month, measurements) of an untyped sheet.

    A date that does not exist gives no month. Text that is no finite decimal number is NULL.
    """
    values = sheet_values(sheet)
    collected = F.when(F.col("collected_on").rlike(DATE_TEXT), F.try_to_date("collected_on", "yyyy-MM-dd"))

    def number(name: str) -> Column:
        x = F.when(F.col(name).rlike(DECIMAL_TEXT), F.col(name).try_cast("double"))
        return F.when(F.abs(x) < float("inf"), x).alias(name)

    return values.select("specimen_id", F.trunc(collected, "month").alias("delivery_month"), *map(number, MEASURED))


def delivery_moments(deliveries: DataFrame) -> DataFrame:
    """For every delivery and measurement: count, mean, squared deviations from it, least and largest value."""
    of = lambda c: F.struct(
        F.lit(c).alias("column_name"),
        F.count(c).alias("value_count"),
        F.avg(c).alias("mean"),
        (F.var_pop(c) * F.count(c)).alias("deviations"),
        F.min(c).alias("least"),
        F.max(c).alias("largest"),
    )
    return deliveries.groupBy("delivery_month").agg(F.array(*map(of, MEASURED)).alias("m")).select("delivery_month", F.inline("m"))


def merged_scales(moments: DataFrame) -> DataFrame:
    """Mean and sample deviation over each delivery and all before it, as one row per delivery.

    ``moments`` has a ``position``, the order of arrival. Deviations are summed around the first
    known mean, which keeps them exact where values are large and close together. The windows
    see one row per delivery.
    """
    arrived = Window.partitionBy("column_name").orderBy("position")
    so_far = arrived.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    all_ = arrived.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    n, shift = F.col("value_count"), F.col("mean") - F.col("origin")
    sums = moments.withColumn("origin", F.first("mean", ignorenulls=True).over(all_)).select(
        "delivery_month", "column_name", "origin",
        F.sum("value_count").over(so_far).alias("n"),
        F.sum(n * shift).over(so_far).alias("shifted"),
        F.sum(F.col("deviations") + n * shift * shift).over(so_far).alias("squares"),
        (F.min("least").over(so_far) < F.max("largest").over(so_far)).alias("varies"),
    )
    mean = F.col("origin") + F.col("shifted") / F.col("n")
    variance = (F.col("squares") - F.col("shifted") * F.col("shifted") / F.col("n")) / (F.col("n") - 1)
    scale = F.when(F.col("varies"), F.struct(mean.alias("mean"), F.sqrt(variance).alias("deviation")))
    return sums.select("delivery_month", "column_name", scale.alias("scale")).groupBy("delivery_month").agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("scale"))).alias(f"{c}_scale") for c in MEASURED]
    )


def standardize_new_deliveries(deliveries: DataFrame, location: str) -> DataFrame:
    """Score the deliveries not yet stored at ``location``, in month order, and return all scores so far.

    Rows of a month that has been scored are left out, so a run that was stopped can be repeated.
    Scores and moments are published together. A measurement is NULL where fewer than two
    different values have been delivered.
    """
    store = VersionedTables(deliveries.sparkSession, location)
    stored = store.folders()
    earlier = store.read("delivery_moments") if stored else None
    if earlier is not None:
        known = earlier.select(F.col("delivery_month").alias("known")).distinct()
        deliveries = deliveries.join(known, F.col("delivery_month").eqNullSafe(F.col("known")), "left_anti")
    with store.start_run() as run:
        moments = delivery_moments(deliveries)
        position = F.dense_rank().over(Window.orderBy(F.asc_nulls_last("delivery_month")))  # four rows per delivery
        if earlier is not None:
            position = position + earlier.agg(F.coalesce(F.max("position"), F.lit(0))).scalar()
        moments = moments.withColumn("position", position)
        moments = run.write("delivery_moments", moments if earlier is None else earlier.unionByName(moments))
        scales = merged_scales(moments).withColumnRenamed("delivery_month", "month")
        scored = deliveries.join(scales, F.col("delivery_month").eqNullSafe(F.col("month")))
        z = [((F.col(c) - F.col(f"{c}_scale.mean")) / F.col(f"{c}_scale.deviation")).alias(c) for c in MEASURED]
        run.write(f"scores/{len(stored)}", scored.select("specimen_id", "delivery_month", *z))
    return store.read_parts("scores")


# --- The same in DuckDB SQL, from all rows of this and earlier months. -------------------------

_SO_FAR = "OVER (ORDER BY delivery_month NULLS LAST RANGE UNBOUNDED PRECEDING)"
STANDARDIZE_DELIVERIES_SQL = f"""WITH v AS (
  SELECT specimen_id,
         CASE WHEN regexp_full_match(collected_on, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
              THEN CAST(date_trunc('month', TRY_CAST(collected_on AS DATE)) AS DATE) END AS delivery_month,
         {", ".join(f"TRY_CAST({sql_null_token_value(c)} AS DOUBLE) AS {c}" for c in MEASURED)}
  FROM specimen_sheet)
SELECT specimen_id, delivery_month, {", ".join(
    f"CASE WHEN min({c}) {_SO_FAR} < max({c}) {_SO_FAR} THEN ({c} - avg({c}) {_SO_FAR}) / stddev_samp({c}) {_SO_FAR} END AS {c}"
    for c in MEASURED)}
FROM v"""
