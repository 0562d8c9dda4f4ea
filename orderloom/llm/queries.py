"""Queries that run the operators on full tables. Each takes a SparkSession and a directory of `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.defaults import BATCH_TIME
from orderloom.llm.cluster import materialize_with_cleanup
from orderloom.llm.decontamination import detect_contamination
from orderloom.llm.extraction import extract_main_text, fit_block_model
from orderloom.llm.language_model import score_corpus, train_language_model
from orderloom.llm.line_dedup import dedup_lines
from orderloom.llm.packing import pack_documents, tokenizer_path
from orderloom.llm.quality import assess_quality
from orderloom.llm.simhash import near_duplicate_groups
from orderloom.llm.toxicity import fit_toxicity, score_toxicity
from orderloom.llm.vocabulary import encode_corpus
from orderloom.llm.warc import PAGE_ID_FIELD, read_warc, write_warc
from orderloom.operators.joins import INPUT_PARTITION_ID, Lookup, look_up
from orderloom.storage.scratch import new_scratch_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip all pages through WARC archives and return each page's record with its payload size and SHA-256.

    Both are computed from the bytes read back. Revisit records use the payload of the response they refer to.
    """

    def round_trip() -> DataFrame:
        warc_dir = new_scratch_path(spark)
        write_warc(read_table(spark, sf_dir, "pages"), warc_dir, BATCH_TIME)
        return read_warc(spark, warc_dir).selectExpr(
            f"bigint(fields['{PAGE_ID_FIELD.lower()}']) AS page_id",
            "bigint(length(payload)) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
            "record_type",
            "coalesce(refers_to, record_id) AS response_id",
            "segments",
            "problem",
        )

    records_df = materialize_with_cleanup(spark, round_trip)
    responses_df = records_df.filter("record_type IS DISTINCT FROM 'revisit'")
    payloads_df = responses_df.selectExpr(
        "response_id", "page_id AS refers_to", "payload_bytes", "payload_digest"
    ).distinct()
    revisits_df = records_df.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved_df = look_up(
        revisits_df,
        Lookup(payloads_df, ["response_id"], "left"),
        spread_by=["page_id", INPUT_PARTITION_ID],
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "segments",
        "problem",
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and pass/fail flag, using language references fitted on all documents."""
    return assess_quality(read_table(spark, sf_dir, "documents"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences in Hilbert curve order, with a checksum for each piece."""
    pieces_df = pack_documents(
        read_table(spark, sf_dir, "documents"), tokenizer_path(TOKENIZER), END_ID
    )
    return pieces_df.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "hilbert_key",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which one."""
    return detect_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out the labels of a fifth of the documents."""
    is_held_out = "crc32(string(doc_id)) % 5 = 0"
    docs = read_table(spark, sf_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(f"NOT {is_held_out}")
    )
    return score_toxicity(docs, model).selectExpr(
        "doc_id",
        f"{is_held_out} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "n_windows",
        "toxic_windows",
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document after removing lines with at least 80% word overlap with an earlier line."""
    return dedup_lines(read_table(spark, sf_dir, "documents"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest ID in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and trigram models trained on 6/7 of the documents."""
    corpus = encode_corpus(
        read_table(spark, sf_dir, "documents"), F.expr("crc32(string(doc_id)) % 7 <> 2")
    )
    model = train_language_model(corpus, new_scratch_path(spark))
    return score_corpus(corpus, model).selectExpr(
        "doc_id",
        "NOT learnt AS held_out",
        "n_tokens",
        "n_known",
        f"{model.layout.frequencies.tokens}L AS train_tokens",
        "unigram_score AS base_score",
        "score",
        "power(10, -score / n_tokens) AS perplexity",
    )


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and markup with a classifier fitted on all pages."""
    pages_df = read_table(spark, sf_dir, "pages")
    return extract_main_text(pages_df, fit_block_model(pages_df))
