"""Predefined queries that each apply one operator to all documents in a corpus folder and summarise its output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.functions.expressions import named
from tillbook.llm import quality_classifier
from tillbook.llm.corpus_folder import (
    BYTE_TOKENIZER_FILE,
    PIECE_MODEL_FILE,
    CorpusFolder,
    resolve_tokenizer_path,
)
from tillbook.llm.decontamination import find_leaks
from tillbook.llm.frames import in_fold
from tillbook.llm.jaccard_join import SimilarityConfig, group_near_duplicates
from tillbook.llm.language_id import fit_languages, identify_languages
from tillbook.llm.repeated_passages import remove_repeated_passages
from tillbook.llm.samples import SampleBound
from tillbook.llm.secret_scan import BASE_DETECTORS, find_secrets
from tillbook.llm.sentence_pieces import round_trip_pieces
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.toxicity import fit_toxicity, score_toxicity


def _select_predictions(
    scored: DataFrame, score_col: str, threshold: float, held_out: Column
) -> DataFrame:
    predicted = (col(score_col) >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), col(score_col).alias("score"), predicted
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    grouped = group_near_duplicates(
        CorpusFolder(spark, folder).documents(),
        SimilarityConfig(width=3, threshold=0.9),
    )
    return grouped.select("doc_id", "n_shingles", "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the documents from training."""
    corpus = CorpusFolder(spark, folder)
    held_out = in_fold(5, 0)
    scored = score_toxicity(
        corpus.documents(),
        fit_toxicity(corpus.labelled("toxic", SampleBound(), held_out)),
    )
    return _select_predictions(scored, "toxicity", 0.5, held_out)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out one quarter of the documents from training."""
    corpus = CorpusFolder(spark, folder)
    held_out = in_fold(4, 2)
    model = quality_classifier.fit_quality(
        corpus.labelled("quality", quality_classifier.SAMPLE_BOUND, held_out)
    )
    scored = quality_classifier.score_quality(corpus.documents(), model)
    return _select_predictions(scored, "quality", 0.7, held_out)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's main language and count its language switches, holding out one third from training."""
    docs = CorpusFolder(spark, folder).documents()
    held_out = in_fold(3, 1)
    model = fit_languages(
        docs.filter(~held_out).select("text", *named(label="string(lang)"))
    )
    output_cols = named(
        score="lang_score", n_switches="greatest(array_size(lang_spans) - 1, 0)"
    )
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", *output_cols
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum question overlap."""
    corpus = CorpusFolder(spark, folder)
    output_cols = named(
        contaminated="array_size(leaks) > 0",
        n_items="bigint(array_size(leaks))",
        item_ids="leaks.item_id",
        overlap="coalesce(array_max(leaks.question_overlap), 0D)",
    )
    return find_leaks(corpus.documents(), corpus.benchmark()).select(
        "doc_id", *output_cols
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base detector findings."""

    def format_spans(findings_expr: str) -> str:
        return f"array_join(transform({findings_expr}, it -> concat_ws(':', it.kind, it.start, it.end)), ',')"

    base_kinds = [detector.name for detector in BASE_DETECTORS]
    output_cols = named(
        **{
            f"n_{kind}": f"bigint(array_size(filter(secrets, it -> it.kind = '{kind}')))"
            for kind in base_kinds
        },
        base_sha256=f"sha2({format_spans(f'filter(secrets, it -> it.kind IN {tuple(base_kinds)})')}, 256)",
        spans=format_spans("secrets"),
        n_linked="bigint(array_size(filter(secrets, it -> it.linked)))",
    )
    return find_secrets(CorpusFolder(spark, folder).documents()).select(
        "doc_id", *output_cols
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 200-byte passages and return per-document removal counts and a digest of the remaining bytes."""
    output_cols = named(
        n_bytes="bigint(coalesce(octet_length(text), 0))",
        n_removed="aggregate(removed, 0L, (total, run) -> total + run.end - run.start)",
        n_spans="bigint(array_size(removed))",
        kept_sha256="sha2(kept, 256)",
    )
    return remove_repeated_passages(
        CorpusFolder(spark, folder).documents(), length=200
    ).select("doc_id", *output_cols)


def piece_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    encoded = round_trip_pieces(
        CorpusFolder(spark, folder).documents(),
        resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizers),
    )
    digests = named(
        ids_sha256="sha2(packed_ids, 256)", decoded_sha256="sha2(decoded, 256)"
    )
    return encoded.select(
        "doc_id", *named(n_tokens="octet_length(packed_ids) DIV 4"), *digests
    )


def token_totals(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, and flag those exceeding a 1,024-token context window."""
    counted = count_tokens(
        CorpusFolder(spark, folder).documents(),
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizers),
    )
    n_bytes = "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    return counted.selectExpr(
        "doc_id", n_bytes, "n_tokens", "n_tokens > 1024 AS over_limit"
    )
