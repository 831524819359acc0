"""End-to-end corpus pipeline tests. The low-quality text and the credential are synthetic."""

from collections import Counter

import numpy as np

import corpus_pipeline
from foldsmith.runtime import materialize, setting_applied
from tests.llm.made_corpus import (
    documents,
    library_encoder,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    replace_words,
    split_words,
)


def test_each_stage_produces_expected_output(spark):
    clean = [(n, generate_text(n, 150 + n), f"s{n % 4}") for n in range(80)]
    corrupted = [
        (
            100 + n,
            " ".join(f"{word}#*#" for word in generate_text(-n, 90).split()),
            "s0",
        )
        for n in range(12)
    ]
    duplicates = [
        (200, clean[0][1], "s1"),
        (201, replace_words(clean[1][1], [70]), "s2"),
    ]
    secret_doc = (
        300,
        f"{generate_text('leak', 100)} password=k3Jd82mfHs71xQp0 {generate_text('rest', 20)}",
        "s3",
    )
    docs = documents(
        spark, [*clean, *corrupted, *duplicates, secret_doc, *make_edge_case_rows()]
    )

    results, current_df = [], docs
    for _, stage in corpus_pipeline.STAGES:
        assert current_df.dtypes == docs.dtypes
        current_df = materialize(stage(spark, current_df, ""))
        results.append(current_df.collect())
    filtered, deduped, masked, mixed, packed = results

    edge_case_ids = [9003, 9004, 9005, 9006, 9007, 9007, None]
    assert Counter(row.doc_id for row in filtered) == Counter(
        [*range(80), 200, 201, 300, 9006, 9006, *edge_case_ids]
    )
    assert Counter(row.doc_id for row in deduped) == Counter(
        [*range(80), 300, *edge_case_ids]
    )
    (changed,) = set(masked) - set(deduped)
    assert len(masked) == len(deduped) and changed.text == secret_doc[1].replace(
        "password=k3Jd82mfHs71xQp0", "[SECRET]"
    )
    n_masked_words, n_mixed_words = (
        sum(len(split_words(row.text)) for row in rows) for rows in (masked, mixed)
    )
    assert 0 <= 1.5 * n_masked_words - n_mixed_words < 9

    encode = library_encoder("byte_bpe_50k.json")
    tokens = Counter(
        (row.doc_id, token)
        for row in packed
        for token in np.frombuffer(row.ids, "<u4").tolist()
    )
    assert tokens == Counter(
        (row.doc_id, token) for row in mixed for token in [*encode(row.text), 0]
    )
    assert max(row.offset + row.length for row in packed) == 2048


def test_multi_megabyte_document_is_not_truncated(spark):
    long_text = generate_text("book", 600_000)
    texts = [
        f"{long_text} password=k3Jd82mfHs71xQp0 The end.",
        *(generate_text(n, 99) for n in range(1, 30)),
    ]
    docs = documents(spark, list(enumerate(texts)))
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, ""))
    chunks = {(row.start, row.ids) for row in docs.filter("doc_id = 0").collect()}
    ids = np.array(
        [*library_encoder("byte_bpe_50k.json")(f"{long_text} [SECRET] The end."), 0],
        "<u4",
    ).tobytes()
    matched_spans = [
        range(start, start + len(data) // 4)
        for start, data in chunks
        if ids.startswith(data, 4 * start)
    ]
    covered_positions = set().union(*matched_spans)
    assert len(long_text) > 3_000_000 and len(covered_positions) == len(ids) // 4


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == [] and {"doc_id", "ids", "sequence_id", "offset"} <= set(
        result.columns
    )


def test_output_is_independent_of_partitioning_and_join_strategy(spark, sample_dir):
    expected = collect_sorted_rows(corpus_pipeline.run(spark, sample_dir))
    with (
        setting_applied(spark, "spark.sql.shuffle.partitions", "3"),
        setting_applied(spark, "spark.sql.adaptive.enabled", "false"),
        setting_applied(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        assert collect_sorted_rows(corpus_pipeline.run(spark, sample_dir)) == expected
