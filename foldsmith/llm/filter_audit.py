"""Measure the overlap between a cleaning pipeline's filters for every possible filter order.

Five filters have 32 subsets. Each document is encoded as a 32-bit mask in which bit ``s`` is set if it passes
all filters in subset ``s``. The mask is the AND of the inverted truth-table columns of the filters it fails.
A positional popcount then gives the pass counts for all subsets at once. Every metric for every order is a
difference of these counts, so each filter is evaluated once and no order is actually executed.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    from_json,
    getbit,
    inline,
    lit,
    make_valid_utf8,
    split,
)

from foldsmith.errors import InvalidParametersError
from foldsmith.llm import frames
from foldsmith.llm.arrays import iter_equal_runs
from foldsmith.operators.grouping import aggregate, join_lookup
from foldsmith.runtime import Batches, map_batches, materialize, materialize_result

MAX_FILTERS = 5
WORD_BITS = 2**MAX_FILTERS

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


class ExactDuplicateFilter:
    """Filter that rejects a document if another with a smaller id has the same text.

    The other document may be in any ``part`` and may itself have been filtered out.
    """


@dataclass(frozen=True)
class FilterAudit:
    """Document pass counts for every subset of filters.

    ``survivors`` has one row per ``part``. Element ``s`` of its ``documents`` array counts the documents that pass
    the filters in bitmask ``s``. ``marked`` holds one such array for each label in ``marks``.
    """

    filters: Sequence[str]
    marks: Sequence[str]
    survivors: DataFrame

    def by_subset(self) -> DataFrame:
        """Return the number of documents ``kept``, overall and per label, for each part and subset of ``filters``."""
        filter_names = F.filter(
            lit(list(self.filters)), lambda _, bit: getbit("subset", bit) == 1
        )
        label_counts = (
            F.expr(f"marked[{i}][subset]").alias(f"{label}_kept")
            for i, label in enumerate(self.marks)
        )
        subsets = self.survivors.selectExpr(
            "*", "posexplode(documents) AS (subset, kept)"
        )
        return subsets.select(
            "part", filter_names.alias("filters"), "kept", *label_counts
        )

    def by_order(self, separator: str = "") -> DataFrame:
        """Return document counts, including zeros, for each part, ``filter_order`` and 1-based ``step``.

        ``kept`` counts documents remaining after the step, ``removed`` those it drops, and ``<label>_lost`` the
        dropped ones with that label. ``redundant`` counts documents that fail the step's filter but were already
        dropped, and ``unique_fails`` those that fail only this filter. ``shapley`` is the number the filter
        removes, summed over all orders: its Shapley value times the number of orders.
        """
        n = len(self.filters)
        step_schema = (
            "filter_order: string, step: int, bit: int, before: int, after: int"
        )
        steps = from_json(
            lit(json.dumps(list(self._steps(separator)))),
            f"array<struct<{step_schema}>>",
        )

        def build_shapley_expr(bit: int) -> str:
            return " + ".join(
                f"{math.factorial(subset.bit_count()) * math.factorial(n - 1 - subset.bit_count())}"
                f" * (documents[{subset}] - documents[{subset | 1 << bit}])"
                for subset in range(2**n)
                if not subset >> bit & 1
            )

        removed = "(documents[before] - documents[after])"
        filter_mask = "(after - before)"
        metric_exprs = {
            "kept": "documents[after]",
            "removed": removed,
            "redundant": f"documents[0] - documents[{filter_mask}] - {removed}",
            "unique_fails": f"documents[{2**n - 1} - {filter_mask}] - documents[{2**n - 1}]",
            **{
                f"{label}_lost": f"marked[{i}][before] - marked[{i}][after]"
                for i, label in enumerate(self.marks)
            },
            "shapley": "shapley[bit]",
        }
        with_shapley = self.survivors.selectExpr(
            "*", f"array({', '.join(map(build_shapley_expr, range(n)))}) AS shapley"
        )
        metric_cols = (F.expr(expr).alias(name) for name, expr in metric_exprs.items())
        return with_shapley.select("*", inline(steps)).select(
            "part", "filter_order", "step", *metric_cols
        )

    def _steps(self, separator: str) -> Iterator[dict]:
        for order in permutations(range(len(self.filters))):
            order_name = separator.join(self.filters[bit] for bit in order)
            applied_mask = 0
            for step, bit in enumerate(order, 1):
                yield {
                    "filter_order": order_name,
                    "step": step,
                    "bit": bit,
                    "before": applied_mask,
                    "after": applied_mask | 1 << bit,
                }
                applied_mask |= 1 << bit


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column | ExactDuplicateFilter],
    label_tables: Mapping[str, DataFrame] | None = None,
    part: str = "lang",
) -> FilterAudit:
    """Evaluate up to five named ``filters`` in one scan of the texts and count the documents passing each subset.

    A filter is a predicate that is true when a document fails; null counts as a pass. It can reference ``text``,
    ``words`` (the text split on ASCII whitespace) and ``doc`` (a struct of the original columns).
    ``label_tables`` maps each label, such as "good", to a table of ``doc_id`` values, which may include
    duplicate or unknown ids.

    A null ``part`` is treated as the empty string. Every row is counted. Rows with the same id are not duplicates
    of each other, and a row with a null id has no label and is excluded from duplicate detection.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise InvalidParametersError(
            f"an audit takes 1 to {MAX_FILTERS} filters, not {len(filters)}"
        )
    label_tables = label_tables or {}

    def compute_pass_counts() -> DataFrame:
        rows = _add_membership_bitmask(
            _evaluate_filters(docs, list(filters.values()), part),
            list(label_tables.values()),
        )
        mask_expr = " & ".join(
            f"IF(fails_{bit}, {~_build_subset_mask(bit) % 2**WORD_BITS}, -1)"
            for bit in range(len(filters))
        )
        pass_masks = rows.selectExpr("part", "marks", f"{mask_expr} AS word")
        counts = map_batches(
            pass_masks,
            _count_passing_docs,
            "part string, marks long, counts array<long>",
        )
        subset_counts = counts.selectExpr(
            "part",
            "marks",
            f"posexplode(slice(counts, 1, {2 ** len(filters)})) AS (subset, n)",
        )
        label_cols = [f"n_{i}" for i in range(len(label_tables))]
        label_aggs = (
            f"sum(n * getbit(marks, {i})) AS {name}"
            for i, name in enumerate(label_cols)
        )
        sums = aggregate(subset_counts, ["part", "subset"], "sum(n) AS n", *label_aggs)
        sums_by_part = aggregate(
            sums,
            ["part"],
            f"sort_array(collect_list(struct({', '.join(sums.columns[1:])}))) AS sums",
        )
        label_arrays = f"array({', '.join(f'sums.{name}' for name in label_cols)})::array<array<long>>"
        return sums_by_part.selectExpr(
            "part", "sums.n AS documents", f"{label_arrays} AS marked"
        )

    return FilterAudit(
        tuple(filters), tuple(label_tables), materialize_result(compute_pass_counts)
    )


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """Count the set bits at each position across unsigned 32-bit words (Klarqvist, Muła and Lemire, 2021).

    A carry-save adder reduces three words to a sum word and a carry word with twice the weight.
    Repeating this leaves at most two words per weight, and only those are unpacked bit by bit.
    """
    counts, weight = np.zeros(WORD_BITS, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while n_triples := len(words) // 3:
            a, b, c = words[: 3 * n_triples].reshape(3, n_triples)
            carries.append(a & b | (a ^ b) & c)
            words = np.concatenate([a ^ b ^ c, words[3 * n_triples :]])
        counts += weight * (words[:, None] >> np.arange(WORD_BITS) & 1).sum(axis=0)
        words = np.concatenate(carries)
        weight = 2 * weight
    return counts


def _build_subset_mask(bit: int) -> int:
    """Return a mask with a bit set for every subset that contains the filter at index ``bit``."""
    return sum(1 << subset for subset in range(WORD_BITS) if subset >> bit & 1)


def _evaluate_filters(
    docs: DataFrame, filters: Sequence[Column | ExactDuplicateFilter], part: str
) -> DataFrame:
    """Return ``doc_id``, ``part`` and ``fails_<bit>``. Duplicates are detected by digest to avoid shuffling text."""
    dedup_bits = [
        bit
        for bit, rule in enumerate(filters)
        if isinstance(rule, ExactDuplicateFilter)
    ]
    predicate_cols = [
        rule.alias(f"fails_{bit}")
        for bit, rule in enumerate(filters)
        if bit not in dedup_bits
    ]
    part_col = coalesce(make_valid_utf8(col(part).cast("string")), lit("")).alias(
        "part"
    )
    texts = frames.nest_documents(docs, frames.doc_id(), part_col, frames.text())
    texts = texts.withColumn(
        "words", array_remove(split("text", WHITESPACE_PATTERN), "")
    )
    if not dedup_bits:
        return texts.select("doc_id", "part", *predicate_cols)
    digest = F.expr("unhex(sha2(coalesce(string(doc.text), ''), 256)) AS digest")
    rows = materialize(texts.select("doc_id", "part", digest, *predicate_cols))
    groups = aggregate(
        rows, ["digest"], "min(doc_id) AS first_id", "max(doc_id) AS last_id"
    )
    rows = join_lookup(
        rows,
        groups.filter("first_id < last_id").drop("last_id"),
        ["digest"],
        ["doc_id"],
        "left",
    )
    return rows.withColumns(
        {f"fails_{bit}": F.expr("doc_id > first_id") for bit in dedup_bits}
    )


def _add_membership_bitmask(
    df: DataFrame, label_tables: Sequence[DataFrame]
) -> DataFrame:
    """Add a ``marks`` bitmask with a bit set for each label table that contains the document."""
    memberships = df.limit(0).selectExpr("doc_id", "0L AS marks")
    for i, label_df in enumerate(label_tables):
        memberships = memberships.unionByName(
            label_df.select(frames.doc_id(), F.expr(f"{1 << i}L AS marks"))
        )
    masks_by_id = aggregate(memberships, ["doc_id"], "bit_or(marks) AS marks")
    return join_lookup(df, masks_by_id, ["doc_id"], how="left").fillna({"marks": 0})


def _count_passing_docs(batches: Batches) -> Batches:
    """Pre-aggregate pass counts by ``part`` and ``marks`` in each batch, so a skewed part does not become a hot key."""
    for batch in filter(len, batches):
        batch = batch.sort_by([("part", "ascending"), ("marks", "ascending")])
        part_codes, label_codes = (
            batch[name].dictionary_encode().indices.to_numpy()
            for name in ("part", "marks")
        )
        groups = list(iter_equal_runs(part_codes.astype(np.int64) << 32 | label_codes))
        pass_masks = batch["word"].to_numpy().astype(np.uint32)
        counts = pa.array([positional_popcount(pass_masks[rows]) for rows in groups])
        yield batch.drop_columns("word").take(
            [rows.start for rows in groups]
        ).append_column("counts", counts)
