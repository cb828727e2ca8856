"""Predefined jobs over the corpus tables in a directory. Each runs one operator with its production settings.

Jobs report sizes and checksums in place of large operator outputs. Intermediate files are stored under
`spark.checkpoint.dir` until the application ends. Tokenizer files are loaded from TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.llm import (
    bpe,
    fertility,
    main_text,
    packing,
    pii,
    simhash,
    token_store,
    warc,
)
from kinfold.llm.corpus import read_table
from kinfold.llm.pii_patterns import PATTERNS
from kinfold.llm.starter_pages import generate_synthetic_pages
from kinfold.llm.starter_spans import generate_synthetic_spans
from kinfold.llm.vocabulary import ID_TYPE, Vocabulary
from kinfold.sources.scratch import create_temp_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def stored_token_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all documents to a token store and read back the location and checksum of each document's token ids."""
    docs_df = read_table(spark, corpus_dir, "documents")
    vocabulary = Vocabulary.load(WORD_VOCABULARY)
    store = token_store.write_token_store(
        docs_df, create_temp_folder(spark, "tokens"), vocabulary, end_id=1
    )
    return store.read().select(
        "doc_id",
        "start",
        _n_tokens(),
        F.crc32("ids").alias("ids_crc32"),
        "stored_bytes",
    )


def fertility_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assess each document's quality from its word counts and its fertility under public tokenizers."""
    return fertility.assess_quality(
        read_table(spark, corpus_dir, "documents"),
        fertility.load_default_vocabularies(),
    )


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, corpus_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, then look up every URL in its index and fetch the records."""
    pages_df = read_table(spark, corpus_dir, "pages")
    archive = warc.write_archive(pages_df, create_temp_folder(spark, "archive"))
    return archive.fetch(archive.captures_of(pages_df)).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def bpe_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode and decode every document, returning checksums of the token ids and the decoded text."""
    docs_df = read_table(spark, corpus_dir, "documents")
    vocabulary = Vocabulary.load(BYTE_VOCABULARY)
    encoded_df = bpe.encode_texts(docs_df.select("doc_id", "text"), vocabulary)
    decoded_df = bpe.decode_ids(
        encoded_df.select("*", _n_tokens(), F.sha2("ids", 256).alias("ids_sha256")),
        vocabulary,
    )
    return decoded_df.withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of every page using a model trained on synthetic pages."""
    pages_df = read_table(spark, corpus_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(
        pages_df, main_text.train_content_model(generate_synthetic_pages(spark))
    )


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """List each document's PII spans as kind:start:end, with counts and a checksum of the regex matches."""
    docs_df = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    pattern_spans = F.filter("spans", lambda span: span["found_by"] == "pattern")

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.find_personal_data(
        docs_df, pii.train_tagger(generate_synthetic_spans(spark))
    ).select(
        "doc_id",
        *map(count_matches, PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Split all documents into training sequences of power-of-two lengths, each with a checksum of its token ids."""
    return training_sequences(read_table(spark, corpus_dir, "documents")).drop("ids")


def training_sequences(docs_df: DataFrame) -> DataFrame:
    """Build sequences of up to 1,024 token ids. Each document chunk fills a whole sequence, so `offset` is always 0."""
    output_dir = f"{create_temp_folder(docs_df.sparkSession, 'packing')}/sequences"
    return packing.pack_documents(
        docs_df, output_dir, Vocabulary.load(BYTE_VOCABULARY), end_id=0
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "batch_id",
        "ids",
    )


def _n_tokens() -> Column:
    return (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens")
