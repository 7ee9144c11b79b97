"""The text operators as jobs over stored tables: each takes (spark, tables_dir) and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (decontaminate, embedding_groups, filter_audit, html_text, language, line_dedup, packing,
                          quality_classifier, quality_rules, simhash, substrings, token_store)
from tillroll.session import read_table

PACKING_VOCABULARY = "word_bpe_49k.json"
STORE_VOCABULARY = "byte_bpe_50k.json"


def tokenizer_path(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """True for the quarter of the documents that language models are not trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces, each with its sequence and its place there."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path(PACKING_VOCABULARY))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.learn_languages(docs.where(~held_out()))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest doc_id among its near duplicates."""
    found = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    found = decontaminate.contamination(read_table(spark, tables_dir, "documents"),
                                        read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without lines that nearly repeat an earlier line of the corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs)


def check_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts of every document, and whether it passes all quality rules."""
    return quality_rules.quality(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "char_distance", "word_distance")


def grade_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected grade of every document: 0 toxic, 1 poor, 2 good.  Those likely to be good are kept."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    rating = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(
        (F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    model = quality_classifier.learn_grades(docs, labels.select("doc_id", rating.alias("grade")), n_grades=3)
    return quality_classifier.grade(docs.select("doc_id", "text"), model).drop("text")


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = html_text.extract_text(read_table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def write_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents to a new token store and read every document back from it."""
    manifest = token_store.new_store(read_table(spark, tables_dir, "documents"), tokenizer_path(STORE_VOCABULARY))
    return token_store.read_token_store(manifest)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document an earlier one already has, and the checksum of the rest."""
    found = substrings.without_repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def group_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many near duplicates every embedding has under its label, and which one of each group stays."""
    return embedding_groups.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five filters removes at every place in every order, per language."""
    return filter_audit.audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
