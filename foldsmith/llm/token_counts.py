"""Cached token counting that avoids re-encoding the same content with the same tokenizer."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length, regexp_replace, sha2, unhex

from foldsmith.llm import frames
from foldsmith.llm.arrays import rebatch_by_text_size
from foldsmith.llm.tokenizing import Tokenizer
from foldsmith.operators.grouping import aggregate, join_lookup
from foldsmith.runtime import local_frame, map_batches, materialize
from foldsmith.sources.files import Location

CACHE_ENTRY_SCHEMA = "digest binary, n_tokens long"


class TokenCountCache:
    """A cache of token counts keyed by content digest, with one subdirectory per tokenizer version.

    Each job commits its own batch directory with a rename, so jobs can share a cache and a failed job leaves
    no partial entries. Concurrent jobs may write the same digest, but the counts will be identical.
    """

    def __init__(self, folder: Location, tokenizer: Tokenizer):
        self.folder = folder / f"tokenizer-{tokenizer.version}"

    def entries(self) -> DataFrame:
        spark = self.folder.spark
        paths = [
            (self.folder / name).path
            for name in self.folder.names()
            if name.startswith("batch-")
        ]
        return (
            spark.read.schema(CACHE_ENTRY_SCHEMA).parquet(*paths)
            if paths
            else local_frame(spark, [], CACHE_ENTRY_SCHEMA)
        )

    def append(self, entries: DataFrame) -> None:
        (self.folder / f"batch-{uuid.uuid4().hex}").publish(
            lambda staging_dir: entries.write.parquet(staging_dir.path)
        )


def content_digest(tokenizer: Tokenizer) -> Column:
    """Return the text's SHA-256 truncated to 128 bits, applying only normalisation that preserves the token count."""
    text = frames.text()
    if tokenizer.collapses_white_space:
        text = regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return unhex(sha2(text, 256).substr(1, 32)).alias("digest")


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row, including duplicates and null IDs.

    Lookups in ``cache_dir`` use digests only. For each cache miss, one text is re-read and encoded, and its
    count is appended to the cache. Empty or null texts have zero bytes and zero tokens.
    """
    cache = TokenCountCache(Location(docs.sparkSession, cache_dir), tokenizer)
    n_bytes = octet_length(frames.text()).cast("long").alias("n_bytes")
    doc_digests = frames.assign_unique_ids(
        docs.select(frames.doc_key(), n_bytes, content_digest(tokenizer)), "row_no"
    )

    key_counts = aggregate(doc_digests, ["digest", "doc_key"], "count(*) AS n_rows")
    unique_digests = materialize(
        aggregate(key_counts, ["digest"], "min(struct(doc_key, n_rows)) AS first")
    )
    cache_misses = materialize(
        unique_digests.join(cache.entries(), "digest", "anti").select(
            "digest", "first.*"
        )
    )
    if not cache_misses.isEmpty():
        texts = frames.fetch_deduplicated_rows(
            docs.select(frames.doc_key(), frames.text()), cache_misses
        )
        cache.append(_compute_token_counts(texts.select("digest", "text"), tokenizer))

    counts = aggregate(
        cache.entries().join(unique_digests, "digest", "semi"),
        ["digest"],
        "max(n_tokens) AS n_tokens",
    )
    return join_lookup(doc_digests, counts, ["digest"], ["row_no"]).select(
        "doc_key.doc_id", "n_bytes", "n_tokens"
    )


def _compute_token_counts(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            _, offsets = tokenizer.encode(batch["text"])
            yield pa.record_batch(
                {"digest": batch["digest"], "n_tokens": np.diff(offsets)}
            )

    return map_batches(texts, count_batch_tokens, CACHE_ENTRY_SCHEMA)
