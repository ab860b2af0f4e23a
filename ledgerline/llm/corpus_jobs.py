"""The corpus operations applied to a folder of tables, one function per job.

Each takes (spark, tables_dir) and returns a DataFrame over the whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import benchmark_hits
from ledgerline.llm.licenses import BASE_NOTICES, licence_places
from ledgerline.llm.neighbours import nearest_neighbours
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.personal_data import personal_data_spans
from ledgerline.llm.pieces import decode_texts, encode_texts
from ledgerline.llm.quality import judge_quality
from ledgerline.llm.ranked_search import ranked_search
from ledgerline.llm.repeated_lines import repeated_spans
from ledgerline.llm.resampling import resample
from ledgerline.llm.secrets import secret_spans
from ledgerline.llm.similar_texts import similar_groups
from ledgerline.llm.spans import as_text
from ledgerline.llm.url_rules import judge_urls
from ledgerline.sources.tables import read_table

URL_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    rules = spark.createDataFrame(list(URL_RULES), "rule string, verdict string")
    judged = judge_urls(read_table(spark, tables_dir, "pages"), rules)
    return judged.select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and of which items."""
    hits = benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return hits.select(
        F.col("id").alias("doc_id"), "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-identical texts that each document belongs to."""
    groups = similar_groups(read_table(spark, tables_dir, "documents"), words=4, percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("group").alias("component_id"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices of every document and where the plain phrases stand."""
    found = licence_places(read_table(spark, tables_dir, "documents"))
    base = F.filter("places", lambda place: place["notice"] < len(BASE_NOTICES))
    found = found.withColumn("base", base)

    def labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{places}.label")), ",")

    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"), F.array_max("base.start").alias("last_word"),
        labels("base").alias("base_labels"), labels("places").alias("labels"),
        F.coalesce(F.array_max("places.score"), F.lit(0.0)).alias("score"))


def _span_columns(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the given kinds, a digest of their spans, and all spans as text."""
    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda span: span["kind"].isin(*kinds))
    return found.select(F.col("id").alias("doc_id"), *[of(kind) for kind in kinds],
                        F.sha2(as_text(base), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: credential forms and strings that pass as random."""
    return _span_columns(secret_spans(read_table(spark, tables_dir, "documents")), ("assign", "access", "hex"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data of every document."""
    return _span_columns(personal_data_spans(read_table(spark, tables_dir, "documents")),
                         ("email", "ip", "card", "phone"))


def word_tokenizer_file() -> str:
    """The default tokenizer's file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, tokenized and packed into windows of 2,048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), word_tokenizer_file()).withColumnRenamed(
        "id", "doc_id")


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of the documents that people found good and not toxic."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def toxic_documents(labels: DataFrame) -> DataFrame:
    """Ids of the documents that people found toxic."""
    return labels.where("toxic = 1").select("doc_id")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each document reads like the trusted ones of its language and holds no toxic words."""
    labels = read_table(spark, tables_dir, "labels")
    judged = judge_quality(read_table(spark, tables_dir, "documents"), trusted_documents(labels), toxic_documents(labels))
    return judged.withColumnRenamed("id", "doc_id").drop("text_hash")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    found = nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.withColumnRenamed("id", "vec_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passages of every document, of 30 words or more, that an earlier document, or place, already holds."""
    found = repeated_spans(read_table(spark, tables_dir, "documents"), least_run=30)
    return found.select(F.col("id").alias("doc_id"), F.size("spans").cast("long").alias("n_removed"), "spans")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that rank highest for the words of each benchmark item."""
    found = ranked_search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def piece_model_file() -> str:
    """The default piece model's file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to."""
    encoded = encode_texts(read_table(spark, tables_dir, "documents"), piece_model_file())
    return decode_texts(encoded, piece_model_file()).select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    drawn = resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return drawn.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))
