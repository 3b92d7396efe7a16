"""Which version of a record was in force at a given time.

Rows and versions of a key are laid in one order of time, and each row takes
the last version before it. So the work grows with the number of rows and
versions, not with their product, as it would in a join on time ranges. Keys
with very many rows are dealt to several tasks, each with all versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one key that a task takes.
ROWS_A_SLICE = 1_000_000


def attach_version_in_force(
    rows: DataFrame, versions: DataFrame, key: str, time: str, version_time: str, rows_a_slice: int = ROWS_A_SLICE
) -> DataFrame:
    """``rows`` with ``version``: the latest version of ``key`` whose ``version_time`` is not after ``time``.

    ``version`` is a struct of the other columns of ``versions``, null
    where the key is null or has no version that early. Of versions with the same key
    and time, the smallest counts, in order of their columns with nulls first. Repeated
    rows stay.
    """
    picked = F.struct(*[c for c in versions.columns if c != key])
    single = versions.groupBy(F.col(key).alias("_key"), F.col(version_time).alias("_time")).agg(F.min(picked).alias("_version"))
    # At most one key for every ``rows_a_slice`` rows is so frequent.
    frequent = rows.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_key").isNotNull() & (F.col("_n") > rows_a_slice)
    )
    slices = F.broadcast(frequent.select("_key", F.ceil(F.col("_n") / rows_a_slice).cast("int").alias("_slices")))
    dealt = single.join(slices, "_key", "left").withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), F.coalesce("_slices", F.lit(1)) - 1))
    )
    row = F.struct(*rows.columns).alias("_row")
    asked = rows.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(time).alias("_time"), row)
    asked = asked.join(slices, "_key", "left").withColumn("_slice", F.floor(F.rand(7) * F.coalesce("_slices", F.lit(1))).cast("int"))
    line = dealt.select("_key", "_slice", "_time", "_version").unionByName(
        asked.select("_key", "_slice", "_time", "_row"), allowMissingColumns=True
    )
    before = Window.partitionBy("_key", "_slice").orderBy("_time", F.col("_row").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    found = line.withColumn("version", F.last("_version", ignorenulls=True).over(before)).where("_row IS NOT NULL")
    without = rows.where(F.col(key).isNull()).withColumn("version", F.lit(None).cast(found.schema["version"].dataType))
    return found.select("_row.*", "version").unionByName(without)
