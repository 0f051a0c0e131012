"""Corpus jobs: each applies one operator to its whole table under a folder ``root``.

Every function takes ``(spark, root)``. ``root`` holds Parquet tables:
``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and
``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from whorl.llm.chat_format import conversation_digests, format_turns, text_parts
from whorl.llm.decontamination import contamination
from whorl.llm.html_text import extract_text, fit_page_model
from whorl.llm.importance_sampling import resample
from whorl.llm.jaccard_join import near_duplicates
from whorl.llm.licenses import find_licenses, known_licenses
from whorl.llm.mixing import mix_sources
from whorl.llm.pii import fit_span_model, span_report
from whorl.llm.quality_rules import apply_quality_rules, fit_quality_rules
from whorl.llm.ranked_search import rank_documents
from whorl.llm.repeated_text import remove_repeats
from whorl.llm.site_quality import classify_quality, fit_quality_model
from whorl.llm.text import table
from whorl.llm.url_rules import crawl_scope, judge_urls


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, and whether base and learned rules keep it."""
    documents = table(spark, root, "documents")
    rules, terms = fit_quality_rules(documents, table(spark, root, "labels"))
    return apply_quality_rules(documents, rules, terms).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Copies of every document in a mix that meets a word target per source."""
    return mix_sources(table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie inside passages of the benchmark."""
    return contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in every document."""
    documents = table(spark, root, "documents")
    return span_report(documents, fit_span_model(documents))


def site_quality(spark: SparkSession, root: str) -> DataFrame:
    """Whether each document's text and site let it stay in the corpus."""
    documents = table(spark, root, "documents")
    return classify_quality(documents, fit_quality_model(documents, table(spark, root, "labels")))


def shingle_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose word shingles are at least 80 % alike."""
    return near_duplicates(table(spark, root, "documents"))


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, root, "pages")
    return extract_text(pages, fit_page_model(pages))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licences whose text every document holds, or is."""
    return find_licenses(table(spark, root, "documents"), known_licenses(spark))


def repeat_removal(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without the long strings that occur elsewhere too."""
    return remove_repeats(table(spark, root, "documents"), with_text=True)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations for training, read them back and summarise each."""
    return conversation_digests(format_turns(text_parts(conversations)))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the crawl scope allows the address of every web page."""
    return judge_urls(table(spark, root, "pages"), crawl_scope(spark))


def ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """The best-matching documents for the text of every benchmark item."""
    return rank_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))


def target_sample(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark texts."""
    return resample(table(spark, root, "documents"), table(spark, root, "benchmark"))
