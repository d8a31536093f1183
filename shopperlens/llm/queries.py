"""Predefined corpus jobs. Each applies one operator with production settings to a full table in a data directory."""

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopperlens.llm import archive, quality_rules, warc
from shopperlens.llm.embedding_dedup import find_near_duplicate_vectors
from shopperlens.llm.frames import checkpoint_and_release
from shopperlens.llm.jaccard_join import find_similar_documents
from shopperlens.llm.language_id import fit_language_model, identify_languages
from shopperlens.llm.line_dedup import remove_repeated_lines
from shopperlens.llm.packing import TextTokenizer, pack_documents
from shopperlens.llm.sentence_pieces import PieceModel, encode_pieces
from shopperlens.llm.sharding import write_shards
from shopperlens.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
    apply_url_rules,
)
from shopperlens.sources.folders import scratch

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
PIECE_MODEL = "piece_bpe_32k.model"
NUM_SHARDS = 8

_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus from each document."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings at a cosine similarity threshold of 0.95 and flag the one to keep per group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL. A tree model trained on the rule-labeled URLs classifies the rest."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages, URL_RULES, fit_url_model(apply_url_rules(pages, URL_RULES))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and count its language spans, holding out 20% of documents from training."""
    documents = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(f"NOT {_HOLDOUT_CONDITION}"))
    )
    return predictions.selectExpr(
        "doc_id",
        f"{_HOLDOUT_CONDITION} AS held_out",
        "lang_pred",
        "score",
        "size(spans) AS n_spans",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each page as a WARC record, then restore the records and return their metadata."""
    with scratch(spark, "archive") as temp_dir:
        archive.archive_pages(
            read_table(spark, data_dir, "pages"), temp_dir, "pages", datetime.now(UTC)
        )
        record = F.col("record")
        payload = F.col("payload")
        record_metadata = archive.restore_records(spark, temp_dir).select(
            archive.parse_page_id(
                warc.extract_header_field(record, "WARC-Record-ID")
            ).alias("page_id"),
            F.length(payload).cast("long").alias("payload_bytes"),
            warc.payload_digest(payload).alias("payload_digest"),
            warc.extract_header_field(record, "WARC-Type").alias("record_type"),
            archive.parse_page_id(
                warc.extract_header_field(record, "WARC-Refers-To")
            ).alias("refers_to"),
        )
        return checkpoint_and_release(record_metadata)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment's position and token id checksum."""
    tokenizer = TextTokenizer(spark, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir))
    segments = pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer, END_OF_DOCUMENT
    )
    return segments.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write eight size-balanced shards, clustered by language, source and size, and return the shard assignments."""
    with scratch(spark, "shards") as temp_dir:
        sharded = write_shards(
            read_table(spark, data_dir, "documents"), temp_dir, NUM_SHARDS, law="bytes"
        )
        assignments = sharded.selectExpr(
            "doc_id",
            "size",
            "crc32(coalesce(text, '')) AS text_crc32",
            "'bytes' AS law",
            "shard",
            "slot",
            "int(NULL) AS grown_shard",
            "run",
            "curve_index",
        )
        return checkpoint_and_release(assignments)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and match count at a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return find_similar_documents(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the quality rules."""
    return quality_rules.evaluate_documents(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        *quality_rules.MEASURES,
        f"{' OR '.join(quality_rules.BASE_RULES.values())} AS base_failed",
        "kept",
        "host_rate",
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, returning digests of the token ids and decoded text."""
    model = PieceModel(spark, tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return encode_pieces(
        read_table(spark, data_dir, "documents"), model, decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )
