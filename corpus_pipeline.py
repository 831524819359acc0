"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function ``(spark, docs, data_dir) -> DataFrame`` that consumes the full output of the previous
stage. All but the last return documents with the same columns as their input. Null text is treated as empty,
empty input produces empty output, and each stage documents how it handles duplicate rows. Input text of any
length is processed in full. Extra columns pass through unchanged, even if their names collide with a stage's
internal columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from foldsmith.llm import queries
from foldsmith.llm.minhash import drop_near_duplicates
from foldsmith.llm.mixing import mix_sources
from foldsmith.llm.packing import pack_documents
from foldsmith.llm.quality import drop_low_quality
from foldsmith.llm.secret_scan import scan_secrets
from foldsmith.llm.shingles import SimilaritySettings
from foldsmith.llm.tokenizing import Tokenizer
from foldsmith.runtime import materialize_result


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects, including blank ones. Duplicates are all kept or all dropped."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(
        docs, SimilaritySettings(shingle_words=5, threshold=0.8)
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets without dropping rows. A hex string is redacted only if it looks live and has few owners."""
    return scan_secrets(docs).redacted()


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each row up to twice, keeping its id and truncating each copy to its word allocation in the mix."""
    return mix_sources(
        docs, queries.repeating_weights, queries.MIX_SETTINGS
    ).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return token id chunks with their training sequence positions."""
    tokenizer = Tokenizer.read(queries.PACKING_TOKENIZER)
    chunks_df = pack_documents(
        docs, tokenizer, queries.SEQUENCE_TOKENS, queries.END_OF_DOCUMENT
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialised as Parquet for the next stage and deleted once that stage's output is written.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return queries.read(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialize_result(
            lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
