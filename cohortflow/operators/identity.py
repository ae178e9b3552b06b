"""Study numbers that replace patient numbers, and the replacement itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.sizing import PATIENT_ROW_LIMIT, broadcast_if_small


def hidden(spark: SparkSession, secret: str) -> Column:
    """``secret`` as a column whose value shows in no plan, and so in no log of plans.

    A literal would be printed with its value; a subquery over a one-row table is not.
    """
    return spark.createDataFrame([(secret,)], "secret string").scalar()


def secret_order_key(patient_num: Column, secret: Column) -> Column:
    """SHA-256 of ``secret:patient_num``: a random-looking order fixed by the secret."""
    return F.sha2(F.concat(secret, F.lit(":"), patient_num.cast("string")), 256)


DIGEST_BUCKET_CHARS = 4
"""Leading hex digits of the digest that pick a patient's numbering bucket (65,536 buckets)."""


def mapping_random(patients: DataFrame, secret: str, siteid: str = "") -> DataFrame:
    """A random permutation 1..N of the N ``patients``.

    The order is the SHA-256 digest of the secret and the patient number, so
    the same secret and inputs give the same mapping however the data is
    partitioned.  The digest's leading hex digits split the patients into
    65,536 evenly filled buckets in digest order; each bucket is numbered by a
    window and shifted by the sizes of the buckets before it.  Everything is a
    pure function of the rows, so a recomputed partition gets the same numbers
    and nothing needs to be materialised.
    """
    keyed = (
        patients.select("patient_num")
        .distinct()
        .withColumn("_order", secret_order_key(F.col("patient_num"), hidden(patients.sparkSession, secret)))
        .withColumn("_bucket", F.conv(F.substring("_order", 1, DIGEST_BUCKET_CHARS), 16, 10).cast("int"))
    )
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # one row per bucket: at most 65,536 rows whatever the number of patients
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_bucket").orderBy("_order", "patient_num")
    numbered = keyed.join(F.broadcast(offsets), "_bucket").withColumn(
        "study_num", (F.col("_start") + F.row_number().over(within)).cast("bigint")
    )
    return numbered.select(F.lit(siteid).alias("siteid"), "patient_num", "study_num")


def mapping_crosswalk(patients: DataFrame, crosswalk: DataFrame, siteid: str = "") -> DataFrame:
    """Study numbers from an identifier crosswalk: distinct (patient, study)
    pairs where ``patient_ide`` is exactly the decimal text of the patient
    number; ``study_num`` is the crosswalk's ``patient_num``."""
    ids = patients.select(
        "patient_num", F.col("patient_num").cast("string").alias("_ide")
    ).distinct()
    ids = broadcast_if_small(ids, PATIENT_ROW_LIMIT)
    pairs = crosswalk.select(
        F.col("patient_ide").alias("_ide"), F.col("patient_num").alias("study_num")
    ).join(ids, "_ide")
    return pairs.select(F.lit(siteid).alias("siteid"), "patient_num", "study_num").distinct()


def mapping_identity(patients: DataFrame, siteid: str = "") -> DataFrame:
    """Patient numbers kept: ``study_num = patient_num``."""
    return patients.select("patient_num").distinct().select(
        F.lit(siteid).alias("siteid"), "patient_num", F.col("patient_num").alias("study_num")
    )


def usable_mapping(mapping: DataFrame) -> DataFrame:
    """Pairs whose patient has exactly one study number that serves no other patient."""
    pairs = mapping.select("patient_num", "study_num").distinct()
    one_study = pairs.groupBy("patient_num").agg(F.count("study_num").alias("_k")).where("_k = 1")
    one_patient = pairs.groupBy("study_num").agg(F.count("patient_num").alias("_k")).where("_k = 1")
    return pairs.join(one_study.select("patient_num"), "patient_num", "left_semi").join(
        one_patient.select("study_num"), "study_num", "left_semi"
    )


def prepared_mapping(mapping: DataFrame) -> DataFrame:
    """The usable pairs of ``mapping``, checkpointed and marked for broadcast
    when small, ready to rekey several tables."""
    usable = usable_mapping(mapping).checkpoint(eager=True)
    return broadcast_if_small(usable, PATIENT_ROW_LIMIT)


def rekey(
    df: DataFrame, mapping: DataFrame, on_unmapped: str = "drop", prepared: bool = False
) -> DataFrame:
    """Replace ``patient_num`` by its study number.

    Rows of patients without exactly one (unshared) study number are dropped,
    so no real patient number leaves through these tables.  With
    ``on_unmapped='error'`` such a row fails the job instead.  ``prepared``
    says ``mapping`` already comes from :func:`prepared_mapping`.
    """
    usable = mapping if prepared else broadcast_if_small(usable_mapping(mapping), PATIENT_ROW_LIMIT)
    cols = df.columns
    if on_unmapped == "error":
        joined = df.join(usable, "patient_num", "left")
        study = F.when(
            F.col("study_num").isNull(),
            F.raise_error(F.lit("patient without a unique study number")),
        ).otherwise(F.col("study_num"))
        return joined.select(*[study.alias(c) if c == "patient_num" else F.col(c) for c in cols])
    joined = df.join(usable, "patient_num", "inner")
    return joined.select(
        *[F.col("study_num").alias(c) if c == "patient_num" else F.col(c) for c in cols]
    )


def stamp_site(df: DataFrame, siteid: str) -> DataFrame:
    """Set ``siteid`` on every row, keeping the column order."""
    if "siteid" in df.columns:
        return df.withColumn("siteid", F.lit(siteid))
    return df.select(F.lit(siteid).alias("siteid"), *df.columns)
