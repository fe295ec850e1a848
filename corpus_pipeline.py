"""Turn raw documents into training tokens, one stage after another.

Each stage gets all documents that the one before it kept and returns them with the same
columns; the last one returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import boilerplate, bpe, decontamination, importance, similarity_join
from farelens.llm.tables import RunTables, documents


def sample_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that importance resampling chooses."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return importance.resample(docs, labels).where("kept").select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the lines that a source repeats on many pages."""
    return boilerplate.drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the least id."""
    groups = similarity_join.near_duplicates(docs)
    first = groups.where("doc_id <=> component_id").select(F.col("doc_id").alias("_first")).distinct()
    kept = docs.join(first, docs["doc_id"].eqNullSafe(first["_first"]), "left_semi")
    return kept.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).select(docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents of which a notable part is from test items."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.test_hits(docs, benchmark, "_hits").where(~decontamination.contaminated("_hits")).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to it."""
    tokenizer = bpe.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = docs.withColumn("token_ids", tokenizer.encode("text"))
    same = tokenizer.decode("token_ids") == F.coalesce("text", F.lit(""))
    return tokens.select("doc_id", "source", "lang", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), same.alias("decodes"))


STAGES = [
    ("quality classifier", sample_quality),
    ("line dedup", drop_boilerplate),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written before the next stage reads it."""
    tables = RunTables(spark, "corpus")
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = tables.save(stage(spark, docs, sf_dir))
    return docs
