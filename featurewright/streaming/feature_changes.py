"""Changes of feature values between consecutive events of a listing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurewright.functions.columns import is_numeric, present


def _change(column: T.StructField) -> Column:
    """The change of one column from ``_before`` to ``_now``; null if the value is the same."""
    old, new = F.col("_before")[column.name], F.col("_now")[column.name]
    number = is_numeric(column.dataType)
    values = [(value.cast(kind) if number == (kind == "double") else F.lit(None).cast(kind)).alias(name)
              for name, value, kind in (("old_number", old, "double"), ("new_number", new, "double"),
                                        ("old_text", old, "string"), ("new_text", new, "string"))]
    return F.when(~old.eqNullSafe(new), F.struct(F.lit(column.name).alias("column_name"), *values))


def feature_changes(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per event and column whose value differs from the listing's event before it.

    Events are ordered by ``event_time``, then ``event_id``; repeated deliveries count once. Null and NaN are
    both missing. Numbers are returned in ``old_number`` and ``new_number``, other values as text.

    Neighbours are found within each day of a listing, and the last event of a day is carried to the
    listing's next active day. A listing that is edited all the time is so spread over many tasks.
    """
    fields = [events.schema[c] for c in columns]
    order = ["event_time", "event_id"]
    days = events.dropDuplicates(["event_id"]).select(
        "listing_id", F.to_date("event_time").alias("_day"), *order,
        F.struct(*[present(f.name, f.dataType).alias(f.name) for f in fields]).alias("_now"))
    last = days.groupBy("listing_id", "_day").agg(F.max_by("_now", F.struct(*order)).alias("_last"))
    carried = last.select("listing_id", "_day", F.lag("_last").over(
        Window.partitionBy("listing_id").orderBy("_day")).alias("_carried"))
    earlier = F.lag("_now").over(Window.partitionBy("listing_id", "_day").orderBy(*order))
    pairs = (days.withColumn("_earlier", earlier).join(carried, ["listing_id", "_day"])
             .withColumn("_before", F.coalesce("_earlier", "_carried")).where(F.col("_before").isNotNull()))
    return pairs.select("listing_id", "event_id", "event_time",
                        F.inline(F.array_compact(F.array(*[_change(f) for f in fields]))))
