"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. The first four preserve the input columns;
the last returns each packed piece with its token IDs. See the operators' docstrings for how null,
empty and duplicate rows are handled. Every stage returns an empty table for empty input.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from care_trends.llm.frames import limit_arrow_batches, stored
from care_trends.llm.language_id import filter_known_languages
from care_trends.llm.packing import pack_pieces
from care_trends.llm.pii import redact_personal_data
from care_trends.llm.quality import filter_by_quality
from care_trends.llm.queries import document_pieces, read_table
from care_trends.llm.simhash import drop_near_duplicates
from care_trends.session import build_session
from care_trends.storage import passing_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus languages."""
    limit_arrow_batches(spark)
    return filter_known_languages(docs)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or outside their language's perplexity range."""
    limit_arrow_batches(spark)
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each group of near duplicates."""
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags, keeping every row."""
    limit_arrow_batches(spark)
    return redact_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack the pieces into as few sequences as possible."""
    limit_arrow_batches(spark)
    return pack_pieces(document_pieces(docs))


STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("pii", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each output as Parquet in the shared folder.

    Each intermediate output is deleted as soon as the next stage's output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as temp_dirs:
        for stage in intermediate_stages:
            with temp_dirs.pop_all():
                path = (
                    temp_dirs.enter_context(passing_folder(spark)) / "documents"
                ).path
                stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
        return stored(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
