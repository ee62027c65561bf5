"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the source directory. All stages except the last
preserve their input columns. Each output is staged as Parquet in the shared directory and read back, so losing
an executor recomputes at most part of one stage. A staged output is deleted once the next one is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.jobs import pack_texts, train_quality_model
from tallyhouse.llm.quality import filter_by_quality
from tallyhouse.llm.secret_scan import redact_secrets, train_secret_tagger
from tallyhouse.llm.sources import DOCUMENTS
from tallyhouse.scratch import release_staged, stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in the source directory.

    Null text is treated as empty, and duplicate rows get the same result. If there are no labels, all rows are kept.
    """
    return filter_by_quality(docs, train_quality_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the highest id.

    Null text is treated as empty, and duplicate rows collapse to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles).

    Rows with no words or no id never match and are always kept. Other duplicate rows collapse to one.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials as ``[SECRET]`` and update ``n_chars`` on those rows. Preserves all rows and null text."""
    return redact_secrets(docs, train_secret_tagger(docs), length_column="n_chars")


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and split its token ids into chunks, each assigned a position in a 4,096-token sequence.

    Null or empty text produces only the end token, and duplicate rows produce duplicate chunks.
    """
    return pack_texts(docs, with_ids=True)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("secret_scan", remove_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in the source directory ``sf_dir``. Empty input produces an empty result."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, apply_stage in STAGES:
        previous_docs = docs
        docs = stage(apply_stage(spark, docs, sf_dir))
        release_staged(previous_docs)
    return docs
