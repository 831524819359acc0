import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldsmith.errors import InvalidParametersError
from foldsmith.llm import queries
from foldsmith.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_chunks_to_sequences,
    plan_slot_allocations,
)
from foldsmith.llm.tokenizing import Tokenizer
from tests.llm.made_corpus import (
    documents,
    sort_rows,
    library_encoder,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
)

NAME = "byte_bpe_50k.json"


def compute_best_fit_loads(lengths, capacity):
    """Pack chunks one at a time using best-fit decreasing and return the sorted bin loads."""
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, load in enumerate(loads) if load + length <= capacity
        ]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += length
        else:
            loads.append(length)
    return sorted(loads)


def compute_contiguous_loads(placements):
    """Check that (sequence, offset, length) placements are contiguous and return sorted per-sequence token counts."""
    loads = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == loads[sequence]
        loads[sequence] += length
    assert sorted(loads) == list(range(len(loads)))
    return sorted(loads.values())


def expected_pieces(rows, capacity):
    for doc_id, text, *_ in rows:
        ids = np.array([*library_encoder(NAME)(text or ""), 0], "<u4")
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(counts=st.dictionaries(st.integers(1, 24), st.integers(1, 30), max_size=12))
def test_histogram_plan_matches_per_chunk_best_fit(counts):
    placements, ranks = [], defaultdict(list)
    for (
        length,
        first_rank,
        n_slots,
        slots_per_seq,
        sequence,
        offset,
    ) in plan_slot_allocations(counts, 24):
        placements += [
            (sequence + i // slots_per_seq, offset + i % slots_per_seq * length, length)
            for i in range(n_slots)
        ]
        ranks[length] += range(first_rank, first_rank + n_slots)
    assert ranks == {length: list(range(count)) for length, count in counts.items()}
    assert compute_contiguous_loads(placements) == compute_best_fit_loads(
        Counter(counts).elements(), 24
    )


def test_plan_size_stays_bounded_for_large_chunk_counts():
    counts = {length: 10**11 // (length + 50) for length in range(1, 2049)}
    assert len(plan_slot_allocations(counts, 2048)) < 4 * 2048


def test_sequences_contain_every_token_exactly_once(spark, large_plans):
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(n, n % 40)) for n in range(100)),
        *((n, "a tie") for n in range(100, 200)),
    ]
    packed = pack_documents(documents(spark, rows), Tokenizer.read(NAME), capacity=64)
    chunks = packed.collect()
    assert sort_rows((*chunk[:4], bytes(chunk.ids)) for chunk in chunks) == sort_rows(
        expected_pieces(rows, 64)
    )
    placements = [(chunk.sequence_id, chunk.offset, chunk.length) for chunk in chunks]
    assert compute_contiguous_loads(placements) == compute_best_fit_loads(
        [chunk.length for chunk in chunks], 64
    )

    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :][: 4 * chunk.length] == chunk.ids
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id

    packed_reversed = pack_documents(
        documents(spark, rows[::-1]), Tokenizer.read(NAME), capacity=64
    )
    assert collect_sorted_rows(packed_reversed) == sort_rows(map(tuple, chunks))


def test_empty_input_returns_no_chunks(spark):
    assert pack_documents(documents(spark, []), Tokenizer.read(NAME)).collect() == []


def test_rejects_chunks_with_invalid_lengths(spark):
    with pytest.raises(InvalidParametersError, match="2 pieces"):
        assign_chunks_to_sequences(spark.range(6).toDF("length"), capacity=4)


def test_best_fit_packing_query_matches_reference_on_sample_data(spark, sample_dir):
    chunks = queries.best_fit_packing(spark, sample_dir).collect()
    expected = expected_pieces(
        queries.read(spark, sample_dir, "documents").collect(), 2048
    )
    assert sort_rows(chunk[:5] for chunk in chunks) == sort_rows(
        (*chunk, zlib.crc32(ids)) for *chunk, ids in expected
    )
    assert (
        max(
            compute_contiguous_loads(
                (chunk.sequence_id, chunk.offset, chunk.length) for chunk in chunks
            )
        )
        == 2048
    )
