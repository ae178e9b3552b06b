"""Corpus jobs over a folder of tables, each a function of (spark, folder)."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .alignment import token_alignment
from .host_rules import host_verdicts
from .language_scores import language_scores
from .mixture import mixed
from .near_duplicates import near_duplicates
from .nearest_codes import nearest, sign_codes
from .packing import packed
from .quality import quality_scores
from .spelling import spelling_variants
from .surrogates import with_surrogates
from .tables import in_fold, read
from .toxicity import toxicity_scores
from .url_rules import url_verdicts
from .vector_duplicates import near_duplicate_vectors

URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
"""The url filter list: host, start of the path, verdict."""


def _held_out_scores(scores: DataFrame, held_out) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned outside the held-out quarter."""
    held_out = in_fold(F.col("doc_id"), 4, 2)
    labels = read(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return _held_out_scores(quality_scores(read(spark, folder, "documents"), labels), held_out)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learned outside the held-out fifth."""
    held_out = in_fold(F.col("doc_id"), 5, 0)
    labels = read(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return _held_out_scores(toxicity_scores(read(spark, folder, "documents"), labels), held_out)


def judge_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the keep verdict of every document, its source being its host."""
    return host_verdicts(read(spark, folder, "documents"), F.col("source"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the url filter list on every page."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    return url_verdicts(read(spark, folder, "pages"), rules)


SURROGATE_KEY_SETTING = "spark.cohortflow.surrogate.secret"


def surrogate_key(spark: SparkSession) -> str:
    """The secret behind all surrogates: a session setting, else a random one for this run.

    Set it where several runs must give an entity the same surrogate.  Spark hides settings
    whose name contains "secret" in its logs.
    """
    return spark.conf.get(SURROGATE_KEY_SETTING, None) or secrets.token_hex(32)


def replace_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by surrogates."""
    return with_surrogates(read(spark, folder, "documents"), surrogate_key(spark))


def source_levels() -> dict:
    """The tree of a corpus: families of sources, their languages, the sources."""
    return {
        "domain": F.regexp_extract("source", r"^[^0-9]*", 0),
        "lang": F.col("lang"),
        "source": F.col("source"),
    }


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the mixture takes, and in which pass over their source."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return mixed(documents, source_levels()).select("doc_id", "domain", "lang", "source", "n_tokens", "epoch")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file, by default that of the packed sequences, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 4096 tokens."""
    return packed(read(spark, folder, "documents"), tokenizer_path())


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class, group and number of links of every document: five-word runs, similarity 0.8."""
    return near_duplicates(read(spark, folder, "documents"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, learned outside the held-out fifth."""
    held_out = in_fold(F.col("doc_id"), 5, 1)
    scores = language_scores(read(spark, folder, "documents"), ~held_out)
    return scores.select(
        "doc_id",
        (~F.col("trains")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def nearest_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest sign codes, among all vectors, of every fiftieth vector."""
    codes = sign_codes(read(spark, folder, "embeddings"), "vec_id", "embedding")
    return nearest(codes, F.col("id") % 50 == 0)


def link_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every vector among those of its label: cosine 0.98."""
    return near_duplicate_vectors(read(spark, folder, "embeddings"))


def align_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece-wise tokenizer match in every document."""
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    return token_alignment(read(spark, folder, "documents"), *paths)


def group_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all documents, each with its more frequent spelling one edit away."""
    return spelling_variants(read(spark, folder, "documents"))
