"""A cleaning pipeline for text corpora: quality, near copies, benchmark leaks, secrets, tokens.

Every stage takes the session, the documents that the stage before it kept, and
the folder of tables, and returns a frame. All but the last return documents
with the columns they had. The result of each stage is written to the shared
checkpoint folder, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm.bpe import encoding_digests
from zoneflow.llm.decontamination import without_contained_items
from zoneflow.llm.quality import accepted_documents, train_quality
from zoneflow.llm.secret_scan import redact_secrets
from zoneflow.llm.similarity import similarity_groups
from zoneflow.llm.storage import rows_with_ids, staged


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return accepted_documents(docs, model)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Of a group without ids, any one stays, and of rows with the same id and text
    only one. Different texts with the same id are different documents.
    """
    row = F.xxhash64("doc_id", "text")
    rows = docs.select(row.alias("row"), "doc_id", "text")
    groups = similarity_groups(rows.select(F.col("row").alias("doc_id"), "text"), size=5, percent=80)
    groups = groups.groupBy(F.col("doc_id").alias("row")).agg(F.min("component_id").alias("component_id"), F.count("*").alias("n"))
    members = staged(groups.join(rows.select("row", "doc_id").distinct(), "row"), "similar")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    kept = staged(members.groupBy("component_id").agg(first).select("first.row"), "kept")
    repeated = members.where("n > 1").select("row")
    copies = members.select("row").join(kept, "row", "left_anti").union(repeated)
    once = staged(repeated.join(kept, "row", "left_semi"), "repeated")

    name = "row_hash"
    while name in docs.columns:
        name += "_"
    hashed = docs.withColumn(name, row)
    single = rows_with_ids(hashed, once.withColumnRenamed("row", name), name).dropDuplicates([name])
    others = hashed.join(copies.withColumnRenamed("row", name), name, "left_anti")
    return others.unionByName(single).drop(name)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_contained_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def documents_without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    clean = redact_secrets(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def tokenized_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the token ids of all documents."""
    return encoding_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("secret scans", documents_without_secrets),
    ("BPE encoding", tokenized_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.split()[0].lower())
    return docs
