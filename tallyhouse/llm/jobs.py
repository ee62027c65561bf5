"""Jobs that run the operators with production settings on the full corpus tables in a source directory.

For large outputs such as token ids, the job returns a checksum instead, which can be used to compare
runs or implementations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import pii, secret_scan
from tallyhouse.llm.bpe import round_trip_texts
from tallyhouse.llm.embedding_dedup import CosineJoin
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tallyhouse.llm.jaccard_join import JaccardJoin
from tallyhouse.llm.lm_scoring import cross_entropy_difference
from tallyhouse.llm.packing import tokenize_and_split, pack_pieces
from tallyhouse.llm.quality import QualityModel, fit_quality_model, score_quality
from tallyhouse.llm.sources import DOCUMENTS, EMBEDDINGS, LABELS, resolve_tokenizer_path
from tallyhouse.llm.spans import listed, filter_spans_by_kind
from tallyhouse.llm.token_ids import count_ids
from tallyhouse.operators.joins import broadcast_if_small

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def train_quality_model(spark: SparkSession, source_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents, holding out one third for evaluation."""
    return fit_quality_model(
        DOCUMENTS.read(spark, source_dir),
        LABELS.read(spark, source_dir).filter(~_is_held_out()),
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality ``score``, ``predicted`` label and whether it was ``held_out`` from training."""
    scored = score_quality(
        DOCUMENTS.read(spark, source_dir), train_quality_model(spark, source_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each embedding's match count at cosine similarity >= 0.95, its component and whether it is kept."""
    return CosineJoin(EMBEDDINGS.read(spark, source_dir)).components()


def pack_texts(
    docs: DataFrame, with_ids: bool, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and the CRC-32 of its ``ids``."""
    pieces = tokenize_and_split(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    metadata_columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    payload_columns = ["loss_tokens", "ids"] if with_ids else ["loss_tokens"]
    packed = pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).select(
            *metadata_columns, *payload_columns
        )
    )
    return packed.select(*metadata_columns, "sequence_id", "offset", *payload_columns)


def document_packing(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the ``pack_texts`` layout for all documents, without the token ids."""
    return pack_texts(DOCUMENTS.read(spark, source_dir), False, tokenizer_dir)


def byte_pair_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and the SHA-256 of the ids and the decoded text."""
    ranks_path = resolve_tokenizer_path(BYTE_PAIR_RANKS, tokenizer_dir)
    return round_trip_texts(DOCUMENTS.read(spark, source_dir), ranks_path).select(
        "doc_id",
        count_ids("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _build_span_report(
    scanned_docs: DataFrame, base_kinds: tuple[str, ...]
) -> DataFrame:
    return scanned_docs.select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind("spans", kind))
            .cast("bigint")
            .alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(listed(filter_spans_by_kind("spans", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        listed("spans").alias("spans"),
        F.col("spans.score").alias("scores"),
    )


def personal_data_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report PII per document: counts and a checksum for the base kinds, plus all ``spans`` and their scores."""
    return _build_span_report(
        pii.find_pii(DOCUMENTS.read(spark, source_dir)), pii.BASE_KINDS
    )


def secrets_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report secrets per document: counts and a checksum for the base kinds, plus all ``spans`` and their scores."""
    docs = DOCUMENTS.read(spark, source_dir)
    return _build_span_report(
        secret_scan.find_secrets(docs, secret_scan.train_secret_tagger(docs)),
        secret_scan.BASE_KINDS,
    )


def target_likeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference between the high-quality documents and the full corpus."""
    positive_labels = (
        LABELS.read(spark, source_dir)
        .filter(F.col("quality") == 1)
        .select("doc_id", "quality")
        .distinct()
    )
    docs = DOCUMENTS.read(spark, source_dir).join(
        broadcast_if_small(positive_labels), "doc_id", "left"
    )
    return cross_entropy_difference(docs, in_target=F.col("quality") == 1)


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's match count and cluster at Jaccard similarity >= 0.8 on five-word shingles."""
    return JaccardJoin(DOCUMENTS.read(spark, source_dir)).classes()


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, in which the maximum id is kept."""
    return find_exact_duplicates(DOCUMENTS.read(spark, source_dir))
