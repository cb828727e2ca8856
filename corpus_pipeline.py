"""Build training sequences from raw documents: quality filtering, near-duplicate removal, PII redaction and packing.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage takes the Spark session, the previous stage's output and the input directory. Rows with null or duplicate
ids and arbitrary extra columns are processed like any others, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from kinfold.llm import fertility, pii, queries, simhash
from kinfold.llm.corpus import read_table
from kinfold.llm.starter_spans import generate_synthetic_spans
from kinfold.session import build_session
from kinfold.sources.scratch import spool


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), repetitive, or outside their token fertility range."""
    return fertility.drop_low_quality(docs, fertility.load_default_vocabularies())


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash, keeping the row with the smallest id in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashConfig(shingle_words=4, radius=4)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each PII span with its entity type. No rows are dropped, and documents without PII are unchanged."""
    return pii.redact_personal_data(
        docs, pii.train_tagger(generate_synthetic_spans(spark))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document, without truncation, into token id sequences whose lengths are powers of two."""
    return queries.training_sequences(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing intermediate results to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, spool(docs) if index else docs, sf_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.partitionBy("length").parquet(
        arguments.output
    )
