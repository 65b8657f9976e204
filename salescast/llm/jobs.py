"""The corpus operators applied to the tables of a folder.

Each job takes ``(spark, tables_dir)`` and returns one row per document, page,
query or piece, as its docstring says.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm import bpe, inner_product, language, near_duplicates, overlap_join, packing, personal_data, quality_rules, rule_ensemble, toxicity, warc
from salescast.llm.samples import remainder
from salescast.sources.tables import checkpoint_root, read_table, work_dir


def _labelled(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    """Training rows: labelled documents outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", label).where(F.col(label).isNotNull())
    return docs.join(labels, "doc_id").where(remainder(F.col("doc_id"), 4) != 2)


def _scored(rows: DataFrame, threshold: float) -> DataFrame:
    return rows.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def _kept(held_out: Column) -> dict[str, Column]:
    return {"doc_id": F.col("doc_id"), "held_out": held_out}


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document by the rule ensemble: doc_id, held_out, score, predicted."""
    model = rule_ensemble.fit_rule_model(_labelled(spark, tables_dir, "quality"))
    docs = read_table(spark, tables_dir, "documents")
    return _scored(rule_ensemble.classify_quality(docs, model, keep=_kept(remainder(F.col("doc_id"), 4) == 2)), 0.7)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document: doc_id, held_out, score, predicted."""
    model = toxicity.fit_toxicity_model(_labelled(spark, tables_dir, "toxic"))
    docs = read_table(spark, tables_dir, "documents")
    return _scored(toxicity.score_toxicity(docs, model, keep=_kept(remainder(F.col("doc_id"), 4) == 2)), 0.3)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred, score."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.fit_language_model(docs.where(remainder(F.col("doc_id"), 5) != 0))
    return language.identify_language(docs, model, keep=_kept(remainder(F.col("doc_id"), 5) == 0))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics and the verdict for every document."""
    checkpoint_root(spark)
    docs = read_table(spark, tables_dir, "documents")
    counts = quality_rules.rule_statistics(docs, keep={"doc_id": F.col("doc_id")}).checkpoint()
    rows = quality_rules.judge(counts, quality_rules.fit_votes(counts))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "posterior"
    )


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str, capacity: int = 2048) -> DataFrame:
    """Every document's pieces and their places in sequences of ``capacity`` ids."""
    checkpoint_root(spark)
    docs = read_table(spark, tables_dir, "documents")
    pieces = packing.token_pieces(docs, _tokenizer("word_bpe_49k.json"), capacity, keep={"doc_id": F.col("doc_id")})
    return packing.pack(pieces.checkpoint(), capacity, ["doc_id", "piece", "ids_crc32"])


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    docs = read_table(spark, tables_dir, "documents")
    return bpe.round_trip(docs, bpe.load_vocabulary(_tokenizer("byte_bpe_50k.json")), keep={"doc_id": F.col("doc_id")})


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document: three-word shingles, similarity 0.85."""
    checkpoint_root(spark)
    return near_duplicates.near_duplicate_classes(read_table(spark, tables_dir, "documents"), words=3, percent=85)


def overlapping_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of every document by links of similarity 0.8 on five-word shingles."""
    checkpoint_root(spark)
    return overlap_join.overlap_classes(read_table(spark, tables_dir, "documents"), words=5, percent=80)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    rows = read_table(spark, tables_dir, "embeddings")
    return inner_product.top_inner_products(rows, F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives in the work folder and read them back.

    Length and digest of a response are taken from the payload read back, those of
    a revisit from its headers. Pages without an id come back without one.
    """
    warc.register(spark)
    path = work_dir(spark, "warc")
    warc.archive_records(read_table(spark, tables_dir, "pages")).write.format("warc").mode("append").save(path)
    records = spark.read.format("warc").load(path)
    number = lambda name: F.nullif(F.regexp_extract(name, "^<urn:page:([0-9-]+)>$", 1), F.lit("")).cast("long")
    stored = F.col("record_type") == "response"
    return records.select(
        number("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        F.when(~stored, number("refers_to")).alias("refers_to"),
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document."""
    docs = read_table(spark, tables_dir, "documents")
    return personal_data.personal_spans(docs, personal_data.fit_field_model(docs), keep={"doc_id": F.col("doc_id")})
