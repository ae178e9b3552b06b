"""Tables for studies of the cohort: hospital episodes, lab values over time, and the
characteristics of severe and other patients."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbering import number_rows
from ..functions.sizing import MAP_ROW_LIMIT, PATIENT_ROW_LIMIT, broadcast_if_small

SUMMARY_CHARACTERISTICS = ("sex", "age_group", "race", "deceased", "still_in_hospital")


def hospital_episodes(cohort: DataFrame, admissions: DataFrame) -> DataFrame:
    """Runs of consecutive hospital days per patient, numbered in time order.

    Stays that overlap, repeat or follow on the next day form one episode.  Only stays
    that start on or after the index date and have a discharge not before their start
    count.  Stays are first reduced to one per patient and start date, so a window holds
    at most one row per date, however many stays a patient has.
    """
    index = cohort.groupBy("patient_num").agg(F.min("admission_date").alias("index_date"))
    stays = (
        admissions.where(F.col("discharge_date") >= F.col("admission_date"))
        .groupBy("patient_num", F.col("admission_date").alias("start"))
        .agg(F.max("discharge_date").alias("end"))
        .join(broadcast_if_small(index, PATIENT_ROW_LIMIT, bound=cohort), "patient_num")
        .where(F.col("start") >= F.col("index_date"))
    )
    by_start = Window.partitionBy("patient_num").orderBy("start")
    covered_to = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = covered_to.isNull() | (F.col("start") > F.date_add(covered_to, 1))
    episodes = (
        stays.withColumn("opens", opens.cast("int"))
        .withColumn("episode", F.sum("opens").over(by_start).cast("int"))
        .groupBy("patient_num", "episode", "index_date")
        .agg(F.min("start").alias("first_date"), F.max("end").alias("last_date"))
    )
    previous_end = F.lag("last_date").over(Window.partitionBy("patient_num").orderBy("episode"))
    return episodes.select(
        "patient_num",
        "episode",
        "first_date",
        "last_date",
        (F.datediff("last_date", "first_date") + 1).alias("hospital_days"),
        F.datediff("first_date", "index_date").alias("days_since_admission"),
        (F.datediff("first_date", previous_end) - 1).alias("days_out"),
    )


def lab_trajectories(lab_means: DataFrame, cohort: DataFrame) -> DataFrame:
    """Exact quartiles of each lab value per day around admission, for severe and other
    patients, interpolated linearly between neighbouring values.

    The values are numbered by one distributed sort and the quartiles read off at their
    positions, so a day on which very many patients have a value is never held by one task.
    """
    group = ["concept_code", "severe", "days_since_admission"]
    severe = cohort.select("patient_num", F.col("severe").cast("int").alias("severe"))
    values = lab_means.select("patient_num", "concept_code", "days_since_admission", "value").join(
        broadcast_if_small(severe, PATIENT_ROW_LIMIT, bound=cohort), "patient_num"
    )
    numbered = number_rows(values, [*group, "value", "patient_num"])
    sizes = numbered.groupBy(*group).agg(F.count(F.lit(1)).alias("patients"), F.min("position").alias("first"))
    placed = numbered.join(broadcast_if_small(sizes, MAP_ROW_LIMIT), group)
    rank = F.col("position") - F.col("first")

    def quantile(quarters: int):
        steps = F.lit(quarters) * (F.col("patients") - 1)  # the position in quarters of a row
        below = F.floor(steps / 4)
        low = F.max(F.when(rank == below, F.col("value").cast("double")))
        high = F.max(F.when(rank == F.ceil(steps / 4), F.col("value").cast("double")))
        return low + (high - low) * (F.max(steps % 4) / 4)

    return placed.groupBy(*group, "patients").agg(
        quantile(1).alias("q25"), quantile(2).alias("median"), quantile(3).alias("q75")
    )


def cohort_characteristics(summary: DataFrame, observations: DataFrame) -> DataFrame:
    """How many severe and other patients have each demographic value, outcome, and
    diagnosis or medication class from before the index date, with their share."""
    values = F.array(
        *[F.struct(F.lit(c).alias("characteristic"), F.col(c).cast("string").alias("level")) for c in SUMMARY_CHARACTERISTICS]
    )
    from_summary = summary.select("severe", "patient_num", F.inline(values))
    groups = summary.select("severe", "patient_num").distinct()
    earlier = (
        observations.where(F.col("days_since_admission") < 0)
        .select("patient_num", F.col("concept_type").alias("characteristic"), F.col("concept_code").alias("level"))
        .distinct()
        .join(broadcast_if_small(groups, PATIENT_ROW_LIMIT, bound=summary), "patient_num")
    )
    sizes = groups.groupBy("severe").agg(F.count(F.lit(1)).alias("size"))  # one row per value of the flag
    return (
        from_summary.unionByName(earlier)
        .distinct()
        .groupBy("severe", "characteristic", "level")
        .agg(F.count(F.lit(1)).alias("patients"))
        .join(F.broadcast(sizes), "severe")
        .select("severe", "characteristic", "level", "patients", (F.col("patients") / F.col("size")).alias("share"))
    )


def survival_curves(summary: DataFrame, cohort: DataFrame, as_of: dt.date) -> DataFrame:
    """Kaplan-Meier estimate of survival by days since admission, for all patients and by group.

    Patients are followed until death or ``as_of``; a death after that counts as alive.
    Returns characteristic, level, day, at_risk, deaths and survival, with one row for day 0
    and for each day with a death in the group.
    """
    died = F.coalesce(F.col("death_date") <= F.lit(as_of), F.lit(False))
    last_day = F.when(died, F.greatest(F.date_diff("death_date", "admission_date"), F.lit(0))).otherwise(
        F.date_diff(F.lit(as_of), "admission_date")
    )
    deaths = cohort.select("patient_num", "death_date")
    levels = [F.struct(F.lit(c).alias("characteristic"), F.col(c).alias("level")) for c in ("sex", "age_group", "race")]
    everyone = F.struct(F.lit("all").alias("characteristic"), F.lit("all").alias("level"))
    days = (
        summary.select("patient_num", "admission_date", "sex", "age_group", "race")
        .where(F.col("admission_date") <= F.lit(as_of))
        .join(deaths, "patient_num")
        .select(last_day.alias("day"), died.cast("bigint").alias("died"), F.explode(F.array(everyone, *levels)).alias("g"))
        .groupBy("g.characteristic", "g.level", "day")
        .agg(F.count(F.lit(1)).alias("leaving"), F.sum("died").alias("deaths"))
    )
    start = days.select("characteristic", "level").distinct().select(
        "*", F.lit(0).alias("day"), F.lit(0).cast("bigint").alias("leaving"), F.lit(0).cast("bigint").alias("deaths")
    )
    # From here on there is at most one row for each group and day.
    group = Window.partitionBy("characteristic", "level")
    later = group.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = group.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    daily = (
        days.unionByName(start)
        .groupBy("characteristic", "level", "day")
        .agg(F.sum("leaving").alias("leaving"), F.sum("deaths").alias("deaths"))
        .withColumn("at_risk", F.sum("leaving").over(later))
        .where("deaths > 0 or day = 0")
    )
    share = 1 - F.col("deaths") / F.col("at_risk")
    # A product as a sum of logarithms; once nobody is left, it is 0.
    product = F.exp(F.sum(F.when(share > 0, F.log(share)).otherwise(0)).over(earlier))
    survival = F.when(F.min(share).over(earlier) <= 0, 0.0).otherwise(product)
    return daily.select("characteristic", "level", "day", "at_risk", "deaths", survival.alias("survival"))
