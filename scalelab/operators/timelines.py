"""Values carried along in time order, with no series or table sorted in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scalelab.session import checkpoint_root, default_parallelism

_DAY, _BUCKET = "_day", "_bucket"


def with_day(rows: DataFrame, series: str, at: str, key: str) -> DataFrame:
    """``rows`` once per ``key``, dealt to tasks by series and day, with the day as a column.

    Copies of a key must agree in series and time.  One shuffle serves both this
    and the windows of :func:`fill_from_earlier`.
    """
    dealt = rows.withColumn(_DAY, F.to_date(at)).repartition(series, _DAY)
    return dealt.dropDuplicates([series, _DAY, key])


def fill_from_earlier(rows: DataFrame, series: str, at: str, key: str, values: Sequence[str]) -> DataFrame:
    """Fill each missing value from the latest strictly earlier row of its series that has it.

    If several rows share that time, the one with the greatest ``key`` counts.
    Null and NaN are missing; every column of ``values`` is filled on its own.
    Adds ``n_filled`` and ``oldest_fill_seconds``, the age of the oldest value
    taken.  ``rows`` comes from :func:`with_day`.

    A series is searched day by day; what its earlier days end with is carried
    over as one row per day, so a series that holds much of the table is spread
    over its days.
    """
    present = lambda c: F.col(c).isNotNull() & ~F.isnan(c)
    known = {c: F.when(present(c), F.struct(F.col(at), F.col(key), F.col(c).alias("value"))) for c in values}
    day_ends = rows.groupBy(series, _DAY).agg(*[F.max(known[c]).alias(c) for c in values])
    days_before = Window.partitionBy(series).orderBy(_DAY).rowsBetween(Window.unboundedPreceding, -1)
    carried = day_ends.select(series, _DAY, *[F.max(c).over(days_before).alias(f"_past_{c}") for c in values])

    earlier_that_day = (
        f"OVER (PARTITION BY `{series}`, {_DAY} ORDER BY `{at}` "
        "RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)"
    )
    searched = rows.withColumns({f"_known_{c}": known[c] for c in values}).select(
        "*", *[F.expr(f"max(_known_{c}) {earlier_that_day}").alias(f"_today_{c}") for c in values]
    )
    taken = {c: F.when(F.col(f"_known_{c}").isNull(), F.coalesce(f"_today_{c}", f"_past_{c}")) for c in values}
    found = searched.join(carried, [series, _DAY]).withColumns({f"_taken_{c}": taken[c] for c in values})
    oldest = F.array_min(F.array(*[F.col(f"_taken_{c}.{at}") for c in values]))
    age = F.expr(f"CAST(CAST(`{at}` - _oldest AS INTERVAL SECOND) AS DECIMAL(20, 6))").cast("double")
    return found.withColumn("_oldest", oldest).select(
        *[
            F.coalesce(f"_known_{c}.value", f"_taken_{c}.value").alias(c) if c in values else F.col(c)
            for c in rows.columns if c != _DAY
        ],
        sum(F.col(f"_taken_{c}").isNotNull().cast("int") for c in values).alias("n_filled"),
        age.alias("oldest_fill_seconds"),
    )


def running_total(rows: DataFrame, order_by: str | Column, value: str, out: str) -> DataFrame:
    """Sum of ``value`` over all rows up to each one, in the order of a key without repeats.

    Rows are range-partitioned on the key and written to the checkpoint folder.
    Each range is summed up by itself, and starts from the total of the ranges
    before it: one number per range, which the driver adds up.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    ranges = default_parallelism(spark)
    dealt = rows.repartitionByRange(ranges, order_by).withColumn(_BUCKET, F.spark_partition_id()).checkpoint()
    totals = dict(dealt.groupBy(_BUCKET).agg(F.sum(value)).collect())  # at most one row per range
    before, total = [], 0
    for bucket in range(ranges):
        before.append(total)
        total += totals.get(bucket) or 0
    start = F.element_at(F.lit(before).cast("array<bigint>"), F.col(_BUCKET) + 1)
    so_far = Window.partitionBy(_BUCKET).orderBy(order_by).rowsBetween(Window.unboundedPreceding, 0)
    return dealt.withColumn(out, start + F.sum(value).over(so_far)).drop(_BUCKET)
