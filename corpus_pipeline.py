"""From raw documents to packed training sequences, one written table per stage.

Each stage takes (spark, docs, tables) and returns the documents it keeps, with the
columns of ``documents``; the last returns the packed sequences with their token ids.  A stage's result is written before the next one starts, so a lost executor
or a restart costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.mixture import plan_mix, sampling_key, take_mix, text_quality, word_count
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.packing import pack_sequences
from tessera.llm.secret_scan import redacted
from tessera.llm.toxicity import fit_toxicity, toxicity_score
from tessera.session import checkpoint_root, scratch_dir
from tessera.sources.tables import read_table

TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the model learned from ``labels`` doesn't call toxic."""
    score = toxicity_score(fit_toxicity(read_table(spark, tables, "documents"), read_table(spark, tables, "labels")))
    return docs.where(score(F.col("text")) < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, 80 % in common."""
    # A doc_id may be missing or repeated, so each row gets a key of its own, which stays once it is written.
    columns, keyed, path = docs.columns, scratch_dir(spark, "keyed"), scratch_dir(spark, "near-copies")
    docs.withColumn("row_key", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(keyed)
    docs = spark.read.parquet(keyed)
    copies = near_duplicates(docs.select(F.col("row_key").alias("doc_id"), "text")).where("not kept")
    copies.select(F.col("doc_id").alias("row_key")).write.parquet(path)
    # Read back, the list has a known size: Spark broadcasts a short one and leaves the texts in place.
    return docs.join(spark.read.parquet(path), "row_key", "left_anti").select(columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by their kind."""
    docs = docs.withColumn("text", redacted("text"))
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document as often as the source mix takes it; where a budget ends, to the nearest whole document."""
    checkpoint_root(spark)
    whole = F.struct(*docs.columns).alias("document")
    docs = docs.select("doc_id", "source", word_count().alias("size"), sampling_key(text_quality()).alias("key"), whole)
    plan = plan_mix(docs.drop("document").checkpoint())
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    return take_mix(docs, plan).withColumn("copy", F.explode(F.array_repeat(F.lit(1), times))).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Sequences of 2048 tokens, with their ids and the place of every piece of text in them."""
    return pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name)
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
