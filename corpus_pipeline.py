"""Prepare a document corpus for training: classify, deduplicate, decontaminate, redact, mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage before
kept and ``sf_dir`` the folder of the label and benchmark tables. All stages but the
last return the columns of ``docs``. Rows without a doc_id can't be looked up in a
stage's verdicts and stay; rows that repeat a doc_id share its verdict. The mix counts
and takes every row by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whorl.llm.decontamination import contamination
from whorl.llm.jaccard_join import near_duplicates
from whorl.llm.mixing import mix_sources
from whorl.llm.pii import fit_span_model, redact
from whorl.llm.site_quality import classify_quality, fit_quality_model
from whorl.llm.text import stored, table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for those whose doc_id is in ``rejected``."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are low quality or toxic by their text and site."""
    model = fit_quality_model(docs, table(spark, sf_dir, "labels"))
    return _without(docs, classify_quality(docs, model).where("not kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where("doc_id != component_id"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a passage of the benchmark."""
    return _without(docs, contamination(docs, table(spark, sf_dir, "benchmark")).where("contaminated"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by marks such as [EMAIL]."""
    return redact(docs, fit_span_model(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix takes, with ``copies``: how often training reads each."""
    docs = docs.drop("copies")
    # Stored with their numbers: a second reading could number the rows differently.
    numbered = stored(docs.withColumn("mix_row", F.monotonically_increasing_id()), "mix-rows")
    copies = mix_sources(numbered, row="mix_row").where("copies > 0").select("mix_row", "copies")
    return numbered.join(copies, "mix_row").select(*docs.columns, "copies")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate join", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", hide_personal_data),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each starting from the stored result of the last."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
