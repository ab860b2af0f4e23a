"""From raw documents to packed training windows, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is
written and read again as the next stage's docs. All stages but the last
return the columns they were given. Documents are told apart by id and text, so
rows that lack an id or share one are judged like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.corpus_jobs import toxic_documents, trusted_documents, word_tokenizer_file
from ledgerline.llm.decontamination import benchmark_hits
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.quality import judge_quality
from ledgerline.llm.secrets import hide_secrets
from ledgerline.llm.selection import rows_not_named, sized
from ledgerline.llm.similar_texts import similar_groups
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a `key` of id and text hash, which tells rows with equal or missing ids apart."""
    return docs.withColumn("key", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that don't read like the trusted ones of their language, and toxic ones."""
    labels = read_table(spark, tables_dir, "labels")
    judged = judge_quality(docs, trusted_documents(labels), toxic_documents(labels))
    rejected = judged.where("not keep").select(F.struct(F.col("id").alias("doc_id"), "text_hash"))
    return rows_not_named(_keyed(docs), rejected, "key").drop("key")


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a `key`: their id, or for missing and repeated ids a large number from id and text.

    `odd` marks the latter. Ids are the smaller keys to shuffle, and few rows need another.
    """
    odd = docs.groupBy(F.col("doc_id").alias("odd_id")).count().where("odd_id is null or count > 1")
    marked = docs.join(sized(odd.select("odd_id", F.lit(True).alias("odd"))), F.col("doc_id").eqNullSafe(F.col("odd_id")), "left")
    number = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    return (marked.withColumn("odd", F.coalesce("odd", F.lit(False)))
            .withColumn("key", F.when(F.col("odd"), number).otherwise(F.col("doc_id"))).drop("odd_id"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-identical texts.

    Those with a missing or repeated id only stay if no other document is in the group.
    """
    numbered = _numbered(docs)
    groups = similar_groups(numbered, words=5, percent=80, id_column="key")
    kept = rows_not_named(numbered, groups.where("id <> group").select("id"), "key")
    once = kept.where("not odd").unionByName(kept.where("odd").dropDuplicates(["key"]))  # rows repeated with their id
    return once.select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that share ten words in a row with a benchmark item."""
    docs = _keyed(docs)
    hits = benchmark_hits(docs, read_table(spark, tables_dir, "benchmark"), id_column="key")
    return rows_not_named(docs, hits.where("size(spans) > 0").select("id"), "key").drop("key")


def blank_out_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep every document, with a label in place of each secret."""
    return hide_secrets(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into windows of 2,048 tokens."""
    return pack_documents(docs, word_tokenizer_file()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_passages),
    ("secrets", blank_out_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    store = TableStore.fresh(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        docs = store.save(stage(spark, docs, tables_dir), f"{number}-{name.replace(' ', '-')}")
    return docs
