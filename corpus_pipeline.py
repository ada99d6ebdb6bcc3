"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, secret redaction, tokenization.

Each stage takes a session, the previous stage's output, and the corpus directory, which contains the labels and the
benchmark. Its output is materialized to Parquet, so losing an executor recomputes at most one stage's tasks. Every
stage handles empty tables, duplicate rows and texts of any length, and passes extra columns through unchanged. Null
text is treated as empty.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, length, when

from tillbook.llm.corpus_folder import (
    PIECE_MODEL_FILE,
    CorpusFolder,
    resolve_tokenizer_path,
)
from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.frames import materialize_and_release, unique_column_name
from tillbook.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from tillbook.llm.quality_classifier import SAMPLE_BOUND, fit_quality, score_quality
from tillbook.llm.secret_scan import redact_secrets
from tillbook.llm.sentence_pieces import encode_pieces
from tillbook.session import build_session

MIN_QUALITY = 0.7


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels. Keep all if no label is negative."""
    model = fit_quality(CorpusFolder(spark, sf_dir).labelled("quality", SAMPLE_BOUND))
    score_col = unique_column_name(docs, "quality")
    return (
        score_quality(docs, model, score_col)
        .filter(col(score_col) >= MIN_QUALITY)
        .drop(score_col)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one lowest-ID row per group. Texts with no words are always kept."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Keep all if the benchmark is empty."""
    return drop_contaminated(docs, CorpusFolder(spark, sf_dir).benchmark())


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` where the text changed. No rows are dropped."""
    original_text_col = unique_column_name(docs, "before")
    redacted_df = redact_secrets(docs.withColumn(original_text_col, col("text")))
    if "n_chars" in docs.columns:
        new_length = when(col("text") != col(original_text_col), length("text")).cast(
            docs.schema["n_chars"].dataType
        )
        redacted_df = redacted_df.withColumn("n_chars", coalesce(new_length, "n_chars"))
    return redacted_df.drop(original_text_col)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece ``ids`` and ``n_tokens`` columns. Empty text encodes to just the BOS and EOS tokens."""
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL_FILE)).withColumn(
        "n_tokens", array_size("ids").cast("bigint")
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("sentencepiece_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``."""
    docs = CorpusFolder(spark, sf_dir).documents()
    for _, stage in PIPELINE_STAGES:
        docs = materialize_and_release(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn a folder of documents into training data."
    )
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="new folder for the kept documents and their token ids"
    )
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
