"""Test KeyedTable, which backs the summary and fitness cache: concurrency, interruptions, compaction and lookups."""

import math
import threading
from functools import partial

import pytest

from foldsmith.runtime import local_frame, run_concurrently
from foldsmith.search.memo import FitnessMemo
from foldsmith.sources import keyed_table
from foldsmith.sources.keyed_table import KeyedTable, Segment


@pytest.fixture
def load(spark):
    return lambda keys, value: local_frame(
        spark, [(key, value) for key in keys], "key int, value string"
    )


@pytest.fixture
def table(load, out):
    return KeyedTable(out / "table", load([], "").schema, ["key"])


def inject_before_next_commit(monkeypatch, action):
    """Run `action` once, after the next writer reads the table and before it commits."""
    original_commit = KeyedTable._commit

    def commit_after_action(*args):
        monkeypatch.setattr(KeyedTable, "_commit", original_commit)
        action()
        return original_commit(*args)

    monkeypatch.setattr(KeyedTable, "_commit", commit_after_action)


def read_sorted_rows(table) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()), key=repr)


def test_insert_keeps_first_row_per_key(table, load):
    assert table.read().collect() == table.look_up(load([1], "")).collect() == []
    added = [
        table.insert_new(load(keys, value))
        for keys, value in [([1, None], "a"), ([1, 2, None], "b"), ([2], "c")]
    ]
    assert added == [True, True, False] and read_sorted_rows(table) == [
        (1, "a"),
        (2, "b"),
        (None, "a"),
    ]


def test_exactly_one_concurrent_publish_succeeds(spark, out):
    def publish(name: str, writer_id: int) -> bool:
        return (out / name).publish(
            lambda staging: (
                (staging / "owner").write_text(str(writer_id)),
                barrier.wait(60),
            )
        )

    for name in map(str, range(15)):
        barrier = threading.Barrier(6)
        outcomes = run_concurrently(
            spark, [partial(publish, name, writer_id) for writer_id in range(6)]
        )
        assert sum(outcomes) == 1 and outcomes[int((out / name / "owner").read_text())]


def test_concurrent_inserts_do_not_duplicate_keys(spark, table, load):
    run_concurrently(
        spark,
        [
            partial(table.insert_new, load(range(start, start + 10), "v"))
            for start in (0, 0, 5, 12)
        ],
    )
    assert sorted(row.key for row in table.read().collect()) == list(range(22))


def test_insert_rechecks_keys_after_commit_conflict(table, load, monkeypatch):
    inject_before_next_commit(
        monkeypatch, lambda: (table.insert_new(load([1], "fast")), table.compact())
    )
    table.insert_new(load([1, 2], "slow"))
    assert read_sorted_rows(table) == [(1, "fast"), (2, "slow")]


def test_compaction_preserves_concurrent_inserts_and_reader_snapshots(
    table, load, monkeypatch
):
    table.insert_new(load([1], "a"))
    snapshot_df = table.read()
    inject_before_next_commit(monkeypatch, lambda: table.insert_new(load([2], "b")))
    table.compact()
    inject_before_next_commit(monkeypatch, table.compact)
    table.compact()
    assert (
        read_sorted_rows(table) == [(1, "a"), (2, "b")]
        and len(table.read().inputFiles()) == 1
    )
    assert dict(snapshot_df.collect()) == {1: "a"}


def test_interruption_before_commit_leaves_table_unchanged(table, load, monkeypatch):
    def interrupt():
        raise InterruptedError

    table.insert_new(load([1], "a"))
    for operation in (partial(table.insert_new, load([2], "lost")), table.compact):
        inject_before_next_commit(monkeypatch, interrupt)
        with pytest.raises(InterruptedError):
            operation()
    table.insert_new(load([2], "b"))
    assert read_sorted_rows(table) == [(1, "a"), (2, "b")]


def test_inserts_auto_compact_and_lookup_prunes_buckets(
    spark, table, load, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_SEGMENTS", 2)
    monkeypatch.setattr(keyed_table, "BYTES_PER_BUCKET", 1000)
    for start in range(0, 500, 100):
        table.insert_new(load(range(start, start + 150), str(start)))
        assert len(table.latest().segments) <= 2
    table.compact()
    matched_df = table.look_up(spark.range(1).selectExpr("320L AS key"))
    assert dict(matched_df.collect()) == {320: "200"} and table.read().count() == 550
    assert len(matched_df.inputFiles()) == 1 < len(table.read().inputFiles())


def test_segment_count_and_write_amplification_are_bounded(table, monkeypatch):
    """Simulate segments as metadata only, at one byte per insert, since writing real ones would take minutes."""
    versions = [keyed_table.Version(0, [])]
    rewritten_bytes = []

    def fake_merge(_, to_merge):
        rewritten_bytes.append(sum(segment.n_bytes for segment in to_merge))
        unmerged = [
            segment for segment in versions[-1].segments if segment not in to_merge
        ]
        fake_commit(
            _,
            versions[-1],
            [Segment(f"merged-{len(versions)}", rewritten_bytes[-1]), *unmerged],
        )

    def fake_commit(_, base, segments):
        versions.append(keyed_table.Version(base.number + 1, segments))
        return True

    class FakeDataFrame:
        def isEmpty(self):
            return False

    stubs = {
        "latest": lambda _: versions[-1],
        "_write_load": lambda *_: Segment(f"load-{len(versions)}", 1),
        "_scan": lambda *_: FakeDataFrame(),
        "_joined": lambda *_: FakeDataFrame(),
        "_merge": fake_merge,
        "_commit": fake_commit,
    }
    for name, stub in stubs.items():
        monkeypatch.setattr(KeyedTable, name, stub)
    for _ in range(1000):
        table.insert_new(FakeDataFrame())
        assert len(versions[-1].segments) <= keyed_table.MAX_SEGMENTS
    assert (
        sum(segment.n_bytes for segment in versions[-1].segments)
        == 1000
        > sum(rewritten_bytes) / math.log2(1000)
    )


def test_memo_keeps_first_fitness_per_genome(spark, out):
    def make_genomes(*rows):
        schema = "genome_id long, population_id long, bits array<int>, reals array<double>, fitness double"
        return local_frame(spark, rows, schema)

    memo = FitnessMemo(out / "memo")
    memo.add(
        make_genomes(
            (5, 1, [1], [0.0], 0.5),
            (6, 1, [1], [-0.0], 0.6),
            (4, 1, [1], [0.0], float("nan")),
        ),
        load_no=0,
    )
    memo.add(make_genomes((1, 1, [1], [0.0], 0.1), (2, 2, [1], [0.0], 0.2)), load_no=1)
    assert sorted(
        memo.entries().select("genome_id", "fitness", "load_no").collect()
    ) == [(2, 0.2, 1), (5, 0.5, 0)]
    result_df = memo.answer(
        make_genomes(
            (7, 1, [1], [0.0], None), (8, 1, [0], [0.0], None), (9, 1, [0], [0.0], None)
        )
    )
    assert sorted(result_df.collect()) == [
        (7, "known", 5, 0.5),
        (8, "measure", 8, None),
        (9, "wait", 8, None),
    ]
