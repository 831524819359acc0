"""Best-fit packing of tokenised documents into training sequences, planned from a histogram of chunk lengths.

Chunks of equal length are interchangeable, so best-fit decreasing only needs the count per length. The size
of the plan depends only on the sequence length. Each chunk is then assigned a slot in the plan by
its rank among chunks of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, when

from foldsmith.errors import InvalidParametersError
from foldsmith.llm import frames
from foldsmith.llm.arrays import unflatten_bytes, enumerate_runs, rebatch_by_text_size
from foldsmith.llm.tokenizing import ID_TYPE, Tokenizer
from foldsmith.operators.grouping import aggregate
from foldsmith.operators.ordering import with_running_aggregates
from foldsmith.runtime import local_frame, map_batches, materialize


class SlotAllocation(NamedTuple):
    """``n_slots`` slots for chunks of one length, with ``per_sequence`` in each of a range of consecutive sequences."""

    length: int
    first_rank: int
    n_slots: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def chunk_documents(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it into chunks only if it exceeds ``capacity``.

    Only a document's first chunk can be partial. Returns ``doc_id``, ``piece``, ``start``, ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). Empty or null text yields one chunk containing
    ``end_id``. Each row is treated as a separate document, including duplicates and rows with a null id.
    """
    if capacity < 1:
        raise InvalidParametersError(
            f"a sequence must hold at least one token, not {capacity}"
        )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            ids, offsets = tokenizer.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            sizes = np.diff(offsets) + 1
            doc_idx, chunk_idx = enumerate_runs(-(-sizes // capacity))
            end = (sizes[doc_idx] - 1) % capacity + 1 + chunk_idx * capacity
            length = np.minimum(end, capacity)
            packed = unflatten_bytes(
                ids, np.append(0, np.cumsum(length)) * ID_TYPE.itemsize
            ).cast(pa.binary())
            columns = [
                batch["doc_id"].take(doc_idx),
                chunk_idx.astype(np.int32),
                end - length,
                length,
                packed,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "piece", "start", "length", "ids"]
            )

    texts = docs.select(frames.doc_id(), frames.text())
    return map_batches(
        texts,
        chunk_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def plan_slot_allocations(
    counts: Mapping[int, int], capacity: int
) -> list[SlotAllocation]:
    """Run best-fit decreasing on the chunk ``counts`` per length, processing equally filled sequences as a group."""
    plan: list[SlotAllocation] = []
    # Sequence ranges as (free space, first sequence, sequence count), sorted by ascending free space.
    ranges: list[tuple[int, int, int]] = []
    n_sequences = 0
    for length in sorted(counts, reverse=True):
        rank = 0
        while remaining := counts[length] - rank:
            best_fit = bisect_left(ranges, (length,))
            if best_fit < len(ranges):
                free_space, first, size = ranges.pop(best_fit)
            else:
                free_space = capacity
                first = n_sequences
                size = -(-remaining // (capacity // length))
                n_sequences += size
            # Once a sequence receives a chunk, it remains the best fit until another of this length no longer fits.
            per_sequence = min(free_space // length, remaining)
            n_used = min(size, remaining // per_sequence)
            plan.append(
                SlotAllocation(
                    length,
                    rank,
                    n_used * per_sequence,
                    per_sequence,
                    first,
                    capacity - free_space,
                )
            )
            rank += n_used * per_sequence
            insort(ranges, (free_space - per_sequence * length, first, n_used))
            if n_used < size:
                insort(ranges, (free_space, first + n_used, size - n_used))
    return plan


def assign_chunks_to_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled without gaps. Chunks of equal length are ranked by a hash of their
    columns, so the result is deterministic. Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    chunks = chunks.drop("sequence_id", "offset")
    hashed = materialize(
        chunks.selectExpr(
            "struct(*) AS piece", "bigint(length) AS length", "xxhash64(*) AS draw"
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(hashed.groupBy(valid_length).count().collect())
    if None in counts:
        raise InvalidParametersError(
            f"{counts[None]} pieces have no length from 1 to {capacity}"
        )

    ddl = ", ".join(f"{name} long" for name in SlotAllocation._fields)
    plan = local_frame(
        chunks.sparkSession, plan_slot_allocations(counts, capacity), ddl
    )
    return (
        with_running_aggregates(hashed, ["length"], ["draw"], sums={"number": "1"})
        .join(broadcast(plan), "length")
        .withColumn("slot", expr("number - 1 - first_rank"))
        .filter("slot >= 0 AND slot < n_slots")
        .selectExpr(
            "piece.*",
            "first_sequence + slot DIV per_sequence AS sequence_id",
            "first_offset + slot % per_sequence * length AS offset",
        )
    )


def pack_documents(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Return the chunks from :func:`chunk_documents` with their assigned ``sequence_id`` and ``offset``."""
    return assign_chunks_to_sequences(
        chunk_documents(docs, tokenizer, capacity, end_id), capacity
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus the ``doc_ids`` and ``offsets`` for attention masks."""
    grouped = aggregate(
        chunks,
        ["sequence_id"],
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS parts",
    )
    return grouped.selectExpr(
        "sequence_id",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
        "aggregate(parts.ids, X'', (sequence, ids) -> concat(sequence, ids)) AS ids",
    )
