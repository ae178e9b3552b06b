"""Facts stored by patient, for sites that cut extracts from the same facts again and again.

The table is dealt into buckets by patient and share (a patient's facts fall into a fixed
number of shares, so that a patient with very many facts fills no bucket alone) and sorted
within them.  A cohort too large to broadcast is then joined without moving the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.observations import SHARE, patient_share

BUCKETS = 1024
"""Give very large fact tables more, so that a bucket stays below about 1 GB."""


def store_facts(facts: DataFrame, table: str, folder: str, buckets: int = BUCKETS) -> DataFrame:
    """Write ``facts`` to ``folder`` (a new one) as catalog table ``table``, and return it."""
    keys = ("patient_num", SHARE)
    dealt = facts.withColumn(SHARE, patient_share()).repartition(buckets, *keys)
    writer = dealt.write.bucketBy(buckets, *keys).sortBy(*keys, "start_date")
    writer.option("path", folder).mode("errorifexists").saveAsTable(table)
    return read_facts(facts.sparkSession, table)


def read_facts(spark: SparkSession, table: str) -> DataFrame:
    """The facts of a table that :func:`store_facts` wrote, ready for an extract's inputs."""
    return spark.table(table)
