"""Predefined jobs that run each operator on a full standard table with production settings.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads from the ``documents``, ``labels`` and
``embeddings`` tables in a data directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit

from foldsmith.llm.collocations import PhraseSettings, mine_phrases, get_top_phrases
from foldsmith.llm.embedding_dedup import CosineLshSettings, find_embedding_duplicates
from foldsmith.llm.exact_search import exact_top_k, quantise_vectors
from foldsmith.llm.filter_audit import ExactDuplicateFilter, audit_filters
from foldsmith.llm.licence_templates import COMMON_LICENCES, LicenceTemplate
from foldsmith.llm.licences import scan_licences
from foldsmith.llm.minhash import find_near_duplicates
from foldsmith.llm.mixing import MixSettings, mix_sources
from foldsmith.llm.neighbours import VectorIndex
from foldsmith.llm.packing import chunk_documents, assign_chunks_to_sequences
from foldsmith.llm.quality import score_quality
from foldsmith.llm.secret_scan import BASE_RULES, scan_secrets
from foldsmith.llm.shingles import SimilaritySettings
from foldsmith.llm.token_counts import count_tokens
from foldsmith.llm.tokenizing import Tokenizer
from foldsmith.llm.toxicity import score_toxicity
from foldsmith.runtime import new_folder

SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
COUNTING_TOKENIZER = "word_bpe_49k.json"

MIX_SETTINGS = MixSettings(total_share=1.5, max_epochs=2)

# Phrases that always assign their label when their words appear consecutively.
BASE_PHRASES = (
    LicenceTemplate("mit", "[under the mit license]"),
    LicenceTemplate("apache-2", "[apache license version 2]"),
    LicenceTemplate("cc-by-nc", "[cc by nc]"),
)

IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"
TOXIC_SCORE = 0.7

# Rejection predicates: too short, too repetitive, too much uppercase, or contains markup characters.
TEXT_FILTERS = {
    "A": "size(words) < 100",
    "B": "100L * size(array_distinct(words)) < 80L * size(words)",
    "C": "100L * (octet_length(text) - octet_length(regexp_replace(text, '[A-Z]+', ''))) > 10L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
}


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def repeating_weights(sources: DataFrame) -> Column:
    """Assign source weights by cycling through 3, 1, 2."""
    return lit([3, 1, 2])[(sources["source_no"] % 3).cast("int")]


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign document chunks to 2,048-token sequences, with a checksum of each chunk's token IDs."""
    tokenizer = Tokenizer.read(PACKING_TOKENIZER, tokenizer_dir)
    chunks = chunk_documents(
        read(spark, data_dir, "documents"), tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return assign_chunks_to_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word usage for a mix sized at 150% of the corpus, with at most two epochs per source."""
    return mix_sources(
        read(spark, data_dir, "documents"), repeating_weights, MIX_SETTINGS
    ).usage()


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return licence labels per document, plus the count, first and last position, and labels of base phrases."""
    scanned = scan_licences(
        read(spark, data_dir, "documents"), (*BASE_PHRASES, *COMMON_LICENCES)
    )
    base_matches = F.filter(
        "matches", lambda match: match["template_no"] < len(BASE_PHRASES)
    )
    return scanned.withColumn("base", base_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for each vector whose ID is divisible by 20."""
    vectors = read(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label vectors connected by cosine similarity >= 0.93 and pick one to keep per cluster."""
    return find_embedding_duplicates(
        read(spark, data_dir, "embeddings"), CosineLshSettings(threshold=0.93)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and keep flag, using a classifier trained without labels."""
    return score_quality(read(spark, data_dir, "documents"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the base rule matches.

    ``n_live`` counts spans whose secret is limited to a few owners; ``n_examples`` counts widely copied ones.
    """

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    def count_spans_sql(condition: str) -> str:
        return f"bigint(size(filter(spans, span -> span.{condition})))"

    base_spans_expr = f"filter(spans, span -> span.rule_no < {len(BASE_RULES)})"
    column_exprs = {
        f"n_{rule.kind}": count_spans_sql(f"kind = '{rule.kind}'")
        for rule in BASE_RULES
    } | {
        "base_sha256": f"sha2({format_spans_sql(base_spans_expr)}, 256)",
        "spans": format_spans_sql("spans"),
        "n_live": count_spans_sql("verdict = 'live'"),
        "n_examples": count_spans_sql("verdict = 'example'"),
    }
    doc_spans = scan_secrets(read(spark, data_dir, "documents")).spans()
    return doc_spans.select(
        "doc_id", *(F.expr(expr).alias(name) for name, expr in column_exprs.items())
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document and flag sequence overflows. Pass ``cache_dir`` to reuse counts."""
    if cache_dir is None:
        cache_dir = new_folder(spark, "token-counts").path
    tokenizer = Tokenizer.read(COUNTING_TOKENIZER, tokenizer_dir)
    counts = count_tokens(read(spark, data_dir, "documents"), tokenizer, cache_dir)
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_TOKENS)


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by 3-word shingle Jaccard similarity >= 0.85 and pick one to keep per cluster."""
    return find_near_duplicates(
        read(spark, data_dir, "documents"),
        SimilaritySettings(shingle_words=3, threshold=0.85),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity. A third of the documents are held out by ID, and their labels are never used.

    ``predicted`` uses a fixed threshold; ``flagged`` uses the threshold calibrated for the document's language.
    """
    train_labels = read(spark, data_dir, "labels").filter(f"NOT {IS_HELD_OUT}")
    return score_toxicity(read(spark, data_dir, "documents"), train_labels).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {TOXIC_SCORE}D) AS predicted",
        "threshold",
        "flagged",
    )


def exact_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise vectors to steps of 1/256 and find the exact top 5 inner products for each ID divisible by 50."""
    vectors = quantise_vectors(read(spark, data_dir, "embeddings"), steps=256)
    return exact_top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 2,000 most cohesive phrases of two to four words that occur at least 30 times."""
    settings = PhraseSettings(min_count=30, max_words=4, nested_share=0.8)
    return get_top_phrases(
        mine_phrases(read(spark, data_dir, "documents"), settings), per_language=2000
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of five cleaning filters removes per language, for all 120 filter orderings.

    A to D are the :data:`TEXT_FILTERS`, and E drops exact duplicates.
    """
    labels = read(spark, data_dir, "labels")
    filters = {name: F.expr(predicate) for name, predicate in TEXT_FILTERS.items()} | {
        "E": ExactDuplicateFilter()
    }
    label_subsets = {
        "good": labels.filter("quality = 1"),
        "toxic": labels.filter("toxic = 1"),
    }
    return audit_filters(
        read(spark, data_dir, "documents"), filters, label_subsets
    ).by_order()


JOBS = (
    best_fit_packing,
    source_mixing,
    licence_scan,
    nearest_neighbours,
    embedding_dedup,
    quality_scores,
    secret_scan,
    token_counts,
    minhash_dedup,
    toxicity_scores,
    exact_top_scores,
    phrase_collocations,
    filter_interactions,
)
