"""Queries that run each operator over a table in a data directory, with compact per-row results."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from care_trends.llm.frames import evaluate_once, limit_arrow_batches
from care_trends.llm.language_id import fit_language_profiles
from care_trends.llm.lm_scoring import score_documents
from care_trends.llm.packing import CAPACITY, pack_pieces
from care_trends.llm.pii import extract_personal_data
from care_trends.llm.pii_rules import BASE_RULES
from care_trends.llm.quality import evaluate_quality
from care_trends.llm.sentence_pieces import PieceModel
from care_trends.llm.simhash import group_near_duplicates
from care_trends.llm.tokens import tokenize_to_pieces
from care_trends.llm.url_filter import ALLOW, BLOCK, SiteRule, evaluate_url
from care_trends.llm.warc_reader import read_chunks, build_record_index
from care_trends.llm.warc_writer import PAGE_ID_FIELD, write_archives
from care_trends.storage import resolve_output_folder

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0

SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and limit the session's Arrow batch size for Python UDFs."""
    limit_arrow_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log probability under a model trained on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, ~_is_held_out(5)).selectExpr(
        "doc_id",
        "NOT trains AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, perplexities and ``kept`` flag."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).drop("text_hash")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language using profiles trained on two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(3)
    prediction = fit_language_profiles(docs.filter(~held_out)).identify()
    predicted = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return predicted.select("doc_id", "held_out", "found.*")


def dropout_encodings(
    spark: SparkSession, data_dir: str, seed: int = 0, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each text to SentencePiece ``ids`` with BPE dropout and check the round trip."""
    model = PieceModel.load(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        evaluate_once(model.encode("text", "doc_id", seed=seed)).alias("ids"),
    )
    return encoded.withColumn("decoded", model.decode("ids")).selectExpr(
        "doc_id",
        "ids",
        "bigint(coalesce(array_size(ids), 0)) AS n_pieces",
        "sha2(decoded, 256) AS decoded_sha256",
        "decoded <=> text AS round_trip",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    pages = read_table(spark, data_dir, "pages")
    files = write_archives(
        pages, resolve_output_folder(spark, output), datetime.now(UTC)
    )
    page_id_field = PAGE_ID_FIELD.lower()
    return build_record_index(read_chunks(files)).select(
        col("fields")[page_id_field].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("original_fields")[page_id_field].cast("long").alias("refers_to"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    return group_near_duplicates(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's training sequence and offset, without its token ids."""
    pieces = document_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pack_pieces(pieces.drop("ids"))


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces that fit a training sequence, each with a CRC32 of its ids."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir)
    pieces = tokenize_to_pieces(docs, tokenizer_path, CAPACITY, END_OF_DOCUMENT)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base-rule matches."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    annotated = extract_personal_data(docs).attach(docs)
    return annotated.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_RULES
        ),
        sha2(format_spans(filter_spans(*BASE_RULES)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed by the site rules, falling back to the blocklist."""
    pages = read_table(spark, data_dir, "pages")
    evaluated = pages.select(
        "page_id", evaluate_url("url", SITE_RULES).alias("judgement")
    )
    return evaluated.select("page_id", "judgement.*")


def _is_held_out(n_folds: int) -> Column:
    """Return true for documents in the held-out one of ``n_folds`` hash folds, false for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(1)
