"""Prepare a document corpus for training, stage by stage.

Each stage takes the documents that the one before it kept, as a table with the columns
of ``documents``; the last returns the packed sequences.  Columns that no stage needs keep
their values, whatever their names.

Missing and empty texts: the classifier scores them like texts of unknown words; of those
that remain, one stays as the copy of all others; they hold no personal data; the mixture
takes them with every whole pass over their source; packed, each is its end token alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm import queries
from cohortflow.llm.mixture import mixed
from cohortflow.llm.near_duplicates import without_near_duplicates
from cohortflow.llm.packing import packed
from cohortflow.llm.quality import quality_scores
from cohortflow.llm.surrogates import with_surrogates
from cohortflow.llm.tables import keep, read


USED = ("doc_id", "text", "lang", "source", "n_chars")
"""Columns that the stages read or renew."""


def _with_columns_kept(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work(docs)`` with the columns of ``docs``; those not used go along under safe names."""
    safe = {c: c if c in USED else f"__kept_{i}" for i, c in enumerate(docs.columns)}
    done = work(docs.select(*[F.col(c).alias(name) for c, name in safe.items()]))
    return done.select(*[F.col(name).alias(c) for c, name in safe.items()])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the folder's labels, accepts."""
    labels = read(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return _with_columns_kept(docs, lambda d: quality_scores(d, labels, keep_columns=True).where("predicted = 1"))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of copies and near copies."""
    return _with_columns_kept(docs, without_near_duplicates)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with surrogates in place of personal data."""
    hidden = _with_columns_kept(docs, lambda d: with_surrogates(d, queries.surrogate_key(spark)))
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return hidden


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the target mixture takes, as often as it takes them."""
    return _with_columns_kept(docs, lambda d: mixed(d, queries.source_levels()))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every token of the mixture lies in the training sequences."""
    return packed(docs, queries.tokenizer_path())


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("personal data", hide_personal_data),
    ("mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each result is written before the next starts."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
