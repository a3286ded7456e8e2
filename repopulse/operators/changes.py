"""Versions of a repository: one row for every change of its language, stars or description."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE = ["language", "stargazers_count", "description"]
# Arrival numbers that are looked at together, so that one busy repository is spread over many tasks.
STRETCH = 1 << 20


def versions(rows: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """The versions of each ``full_name`` in order of ``seq``; nulls in a state equal each other.

    Rows equal in ``seq`` are copies and count once. Runs of equal states are found within stretches
    of arrival numbers first; what one stretch ends with and the next begins with then tells which
    runs go on. No step gathers all rows, or all versions, of a repository, and whole rows are
    shuffled once: runs stay where they were found and get what lies outside their stretch from
    one short row per stretch.
    """
    inside = Window.partitionBy("full_name", "part").orderBy("seq")
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.select("full_name", "seq", "observed_at", F.struct(*STATE).alias("state"), F.floor(F.col("seq") / stretch).alias("part"))
    # The join below would leave these out on one side only, and the two sides would not share a shuffle.
    rows = rows.where("full_name IS NOT NULL AND part IS NOT NULL")
    rows = (rows.withColumn("counts", (~F.lag("seq").over(inside).eqNullSafe(F.col("seq"))).cast("int"))
            .withColumn("begins", (F.col("counts") == 1) & ~F.lag("state").over(inside).eqNullSafe(F.col("state")))
            .withColumn("nth", F.sum("counts").over(so_far)).withColumn("rows", F.sum("counts").over(whole)))
    runs = rows.where("begins").select(
        "full_name", "part", "seq", "observed_at", "state", F.row_number().over(inside).alias("run"),
        F.lead("observed_at").over(inside).alias("until"),
        (F.coalesce(F.lead("nth").over(inside), F.col("rows") + 1) - F.col("nth")).alias("sightings"))

    # Laid out as the runs are, or else Spark would gather these by repository.
    between = _between_stretches(runs).repartition("full_name", "part")
    found = (runs.join(between, ["full_name", "part"])
             .where("NOT (goes_on = 1 AND run = 1)").withColumn("last", F.col("run") == F.col("runs")))
    return found.select(
        "full_name", (F.col("run") + F.col("offset")).cast("int").alias("version"), F.col("seq").alias("first_seq"),
        F.col("observed_at").alias("valid_from"), F.when(F.col("last"), F.col("next.at")).otherwise(F.col("until")).alias("valid_to"),
        (F.col("sightings") + F.when(F.col("last"), F.col("more")).otherwise(0)).alias("sightings"), "state.*")


def _between_stretches(runs: DataFrame) -> DataFrame:
    """What the runs of a stretch need to know of the other stretches of their repository.

    runs: how many there are; goes_on: 1 if the first one continues the stretch before; offset: what
    makes a run's number a version; next: when the first version after the stretch begins; more:
    sightings of the last run in later stretches.
    """
    parts = runs.groupBy("full_name", "part").agg(
        F.max("run").alias("runs"), F.min_by("state", "run").alias("head"),
        # A single run is head and tail; its state need not travel twice.
        F.max_by(F.when(F.col("run") > 1, F.col("state")), "run").alias("tail"),
        F.min_by("sightings", "run").alias("sightings"),
        F.min_by("observed_at", "run").alias("first_at"), F.min_by("until", "run").alias("second_at"))
    by_part = Window.partitionBy("full_name").orderBy("part")
    earlier = by_part.rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("full_name").orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.lag("tail").over(by_part), F.lag("head").over(by_part))
    goes_on = before.eqNullSafe(F.col("head"))
    # In a struct, so that a version that begins at no known time differs from no version.
    begins = F.when(F.col("goes_on") == 0, F.struct(F.col("first_at").alias("at"))).when(
        F.col("runs") > 1, F.struct(F.col("second_at").alias("at")))
    parts = (parts.withColumn("goes_on", goes_on.cast("int"))
             .withColumn("offset", F.coalesce(F.sum(F.col("runs") - F.col("goes_on")).over(earlier), F.lit(0)) - F.col("goes_on"))
             .withColumn("continued", F.coalesce(F.lead(F.col("sightings") * F.col("goes_on")).over(by_part), F.lit(0)))
             .withColumn("tail_version", F.col("offset") + F.col("runs")).withColumn("begins", begins))
    return parts.select("full_name", "part", "runs", "goes_on", "offset",
                        F.last("begins", ignorenulls=True).over(later).alias("next"),
                        F.sum("continued").over(Window.partitionBy("full_name", "tail_version")).alias("more"))
