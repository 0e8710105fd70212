"""Turns a table of raw documents into training sequences, stage by stage.

Each stage takes the Spark session, the documents that the stage before kept,
and the folder of the other tables. Its result is written as Parquet and read
again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from linkscope.llm.containment import without_items
from linkscope.llm.ngram_join import similar_documents
from linkscope.llm.packing import pack_documents
from linkscope.llm.pseudonyms import pseudonymize
from linkscope.llm.quality import fit_text_model, good_labels, judge_documents
from linkscope.llm.scratch import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts, with all their own columns.

    A null text is judged as an empty one, rows without a source or language share
    a site, and repeated rows are each judged alike.
    """
    model = fit_text_model(docs, good_labels(spark.read.parquet(f"{tables}/labels.parquet")))
    rows = docs.select(struct(*docs.columns).alias("row"), "text", "source", "lang")
    return judge_documents(rows, model).where("keep").select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document, that of the smallest doc_id, of each group with similar wording.

    Rows without a doc_id are in no group and stay. Of rows that are equal in
    doc_id and text, with or without a doc_id, one stays.
    """
    first = similar_documents(docs).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(first, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return named.union(docs.where("doc_id is null").dropDuplicates(["text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_items(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with pseudonyms for personal data. Set the secret key in
    the environment variable PSEUDONYM_KEY; without it a public one is used."""
    return pseudonymize(docs, os.environ.get("PSEUDONYM_KEY", "corpus"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token sequences of power-of-two length."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
