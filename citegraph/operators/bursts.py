"""Years in which a work was suddenly in demand.

An article is either calm, and gets its usual share of each year's citations,
or in a burst, and gets twice that. Each year costs the more the less its
citations fit, and starting a burst costs extra. The cheapest course through
an article's years is found in one pass over them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citegraph.config import Columns
from citegraph.functions.ids import numeric_id_strict
from citegraph.operators.prepare import MIN_DATE, date_copies


def yearly_citations(cits: DataFrame, info: DataFrame, columns: Columns = Columns()) -> DataFrame:
    """``id, year, r``: edge rows that cite each work, by the year of the citing work's earliest date."""
    copies = date_copies(info, columns.pub_id)
    citing = copies.select(F.col(columns.pub_id).alias(columns.citing), F.col(MIN_DATE).alias("later"), F.col("n").alias("n"))
    cited = copies.select(F.col(columns.pub_id).alias(columns.cited), F.col(MIN_DATE).alias("earlier"), F.col("n").alias("m"))
    met = cits.select(columns.citing, columns.cited).join(citing, columns.citing).join(cited, columns.cited)
    by_text = met.where("earlier < later").groupBy(columns.cited, F.year("later").alias("year")).agg(F.sum(F.col("n") * F.col("m")).alias("r"))
    number = numeric_id_strict(F.col(columns.cited), what=columns.cited)
    return by_text.groupBy(number.alias("id"), "year").agg(F.sum("r").alias("r"))


def _cheapest_course(years: str, start: Column) -> Column:
    """The burst years on the cheapest course through ``years``; of equally cheap ones, that with fewest."""
    course = "struct<cost:double,bursts:int,path:array<struct<year:int,r:bigint,gain:double>>>"
    begin = F.struct(
        F.struct(F.lit(0.0), F.lit(0), F.array()).cast(course).alias("calm"),
        F.struct(F.lit(float("inf")), F.lit(0), F.array()).cast(course).alias("burst"),
    )

    def after(done: Column, cost: Column, more: Column | None = None) -> Column:
        path = done["path"] if more is None else F.concat(done["path"], F.array(more))
        return F.struct(done["cost"] + cost, done["bursts"] + int(more is not None), path).cast(course)

    def step(done: Column, y: Column) -> Column:
        started = after(done["calm"], start)
        here = F.struct(y["year"], y["r"], y["calm"] - y["burst"])
        return F.struct(
            after(F.least(done["calm"], done["burst"]), y["calm"]).alias("calm"),
            after(F.least(started, done["burst"]), y["burst"], here.cast("struct<year:int,r:bigint,gain:double>")).alias("burst"),
        )

    return F.aggregate(years, begin, step, lambda done: F.least(done["calm"], done["burst"])["path"])


def citation_bursts(yearly: DataFrame) -> DataFrame:
    """``id, first_year, last_year, citations, strength`` per run of burst years.

    ``yearly`` has ``id, year, r``. An article's years run from its first
    cited one to the last of all. ``strength`` tells how much better the
    burst explains these years. Articles that get half of all citations or
    more have none.
    """
    # One row per year of the whole literature.
    totals = yearly.groupBy("year").agg(F.sum("r").alias("d"))
    all_years = F.broadcast(totals.agg(F.map_from_entries(F.collect_list(F.struct("year", "d"))).alias("d"), F.max("year").alias("last")))
    own = yearly.groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("year", "r"))).alias("r"), F.min("year").alias("first"), F.sum("r").alias("cited")
    )
    years = F.transform(
        F.sequence("first", "last"),
        lambda y: F.struct(
            y.alias("year"),
            F.coalesce(F.col("r")[y], F.lit(0)).alias("r"),
            F.coalesce(F.col("d")[y], F.lit(0)).alias("d"),
        ),
    )
    seen = own.join(all_years).select("id", "cited", years.alias("years"))
    seen = seen.withColumn("p", F.col("cited") / F.aggregate("years", F.lit(0).cast("bigint"), lambda s, y: s + y["d"]))

    def cost(y: Column, share: Column) -> Column:
        return -(y["r"] * F.ln(share) + (y["d"] - y["r"]) * F.ln(1 - share))

    priced = F.transform(
        "years",
        lambda y: F.struct(
            y["year"].alias("year"), y["r"].alias("r"), cost(y, F.col("p")).alias("calm"), cost(y, 2 * F.col("p")).alias("burst")
        ),
    )
    courses = seen.where("p < 0.5").withColumn("years", priced)
    found = courses.select("id", F.posexplode(_cheapest_course("years", F.ln(F.size("years").cast("double")))).alias("place", "y"))
    return found.groupBy("id", (F.col("y.year") - F.col("place")).alias("run")).agg(
        F.min("y.year").alias("first_year"),
        F.max("y.year").alias("last_year"),
        F.sum("y.r").alias("citations"),
        F.sum("y.gain").alias("strength"),
    ).drop("run")
