"""Outputs as numbered CSV text lines: a header at 0, rows 1..N in delivery
order, and an empty closing line at N + 1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.csvtext import csv_line, field_text
from ..functions.numbering import number_rows
from ..schemas import OUTPUT_ORDER

SUMMARY_FIELDS = (
    "patient_num", "admission_date", "days_since_admission", "last_discharge_date",
    "still_in_hospital", "severe_date", "severe", "death_date", "deceased", "sex",
    "age_group", "race", "race_collected",
)
COURSE_FIELDS = (
    "patient_num", "days_since_admission", "calendar_date", "in_hospital", "severe", "deceased",
)
OBSERVATION_FIELDS = (
    "patient_num", "days_since_admission", "concept_type", "concept_code", "value",
)
MAPPING_FIELDS = ("patient_num", "study_num")

FIELDS = {
    "patient_summary": SUMMARY_FIELDS,
    "clinical_course": COURSE_FIELDS,
    "patient_observations": OBSERVATION_FIELDS,
    "patient_mapping": MAPPING_FIELDS,
}


def csv_lines(
    df: DataFrame,
    table: str,
    variants: Sequence[dict] = ({"with_siteid": 0},),
    quote: bool = False,
) -> DataFrame:
    """Numbered lines ``(variant columns..., i, line)`` of ``table``.

    Each variant is a dict with ``with_siteid`` (0/1) and optionally
    ``decimals`` (``'fixed'`` or ``'trimmed'``).  Rows are numbered once; the
    variants are produced from each numbered row by a small explode.
    """
    fields = FIELDS[table]
    types = {f.name: f.dataType for f in df.schema.fields}
    numbered = number_rows(df, OUTPUT_ORDER[table], position="i")

    def line(v: dict):
        cols = [field_text(F.col(c), types[c], v.get("decimals", "fixed")) for c in fields]
        if v["with_siteid"]:
            cols = [F.col("siteid").cast("string")] + cols
        return csv_line(cols, quote=quote)

    def header(v: dict):
        names = (["siteid"] if v["with_siteid"] else []) + list(fields)
        return ",".join(names)

    variant_cols = [k for k in variants[0].keys()]
    per_row = F.explode(
        F.array(
            *[
                F.struct(*[F.lit(v[k]).alias(k) for k in variant_cols], line(v).alias("line"))
                for v in variants
            ]
        )
    ).alias("_v")
    data = numbered.select("i", per_row).select(
        *[F.col(f"_v.{k}").alias(k) for k in variant_cols], "i", F.col("_v.line").alias("line")
    )
    total = numbered.agg(F.count(F.lit(1)).alias("_n"))
    edges = total.select(
        F.explode(
            F.array(
                *[
                    F.struct(*[F.lit(v[k]).alias(k) for k in variant_cols], F.lit(0).cast("bigint").alias("i"), F.lit(header(v)).alias("line"))
                    for v in variants
                ]
                + [
                    F.struct(*[F.lit(v[k]).alias(k) for k in variant_cols], (F.col("_n") + 1).cast("bigint").alias("i"), F.lit("").alias("line"))
                    for v in variants
                ]
            )
        ).alias("_e")
    ).select("_e.*")
    return data.unionByName(edges)


WITH_AND_WITHOUT_SITEID = ({"with_siteid": 0}, {"with_siteid": 1})
ALL_OBSERVATION_VARIANTS = tuple(
    {"with_siteid": s, "decimals": d} for s in (0, 1) for d in ("fixed", "trimmed")
)
