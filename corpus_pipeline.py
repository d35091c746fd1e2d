"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it wrote and returns
documents with the same columns; the last returns where every piece of text
lies in the training sequences, with its token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.mixing import WEIGHTS, mix_sources, token_lengths, with_domain
from feedloom.llm.near_duplicates import near_duplicates, store
from feedloom.llm.packing import pack_documents
from feedloom.llm.personal_data import redact
from feedloom.llm.quality import judge_quality
from feedloom.llm.tokens import vocabulary_path
from feedloom.session import read_table, scratch_dir

#: Share of all tokens that the mix keeps. No document comes in twice.
MIX_SHARE = 0.9
#: Words that an encoder remembers: few, as workers of several stages stay alive side by side.
REMEMBERED = 150_000


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules; short ones are judged by what good short ones look like."""
    return judge_quality(docs, read_table(spark, tables_dir, "labels"), keep_short=True).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Where ids repeat, rows with the same id and text count once. Rows then go
    by a number of their own, as different texts under one id are different
    documents, and one row of each group stays.
    """
    columns, name = docs.columns, "doc_id"
    # Ids seldom repeat, and counting them is cheaper than comparing all texts.
    if not docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        name = "__row"
        docs = docs.dropDuplicates(["doc_id", "text"]).orderBy("doc_id")
        docs = store(docs.withColumn(name, F.monotonically_increasing_id()), "numbered")
    copies = near_duplicates(docs, doc_id=name).where("not kept").select(F.col("doc_id").alias(name))
    return docs.join(copies, name, "left_anti").select(*columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind and count the characters anew."""
    return redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Choose documents so that languages and sources follow their target weights."""
    lengths = with_domain(token_lengths(docs, vocabulary_path(), REMEMBERED))
    return mix_sources(with_domain(docs), lengths, WEIGHTS, budget_share=MIX_SHARE, max_epochs=1).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens."""
    return pack_documents(docs, vocabulary_path(), remember=REMEMBERED)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to the scratch folder and read again."""
    folder, docs = scratch_dir(spark, "corpus"), read_table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
