"""Collocation mining from exact n-gram counts over the whole corpus.

Words are ranked by frequency, each text is encoded as runs of ranks, and adjacent ranks are counted in tiles
(:mod:`foldsmith.llm.pair_tiles`). Frequent pairs are then ranked and replace the words as tokens, so the
same step counts trigrams, as two overlapping bigrams, and then 4-grams. A phrase is never more frequent
than its subphrases, so infrequent tokens can be pruned at each length without affecting the result.

Only the fixed-size head of a ranking, which contains all the hot keys, is broadcast. The remaining
tail keys are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64

from foldsmith.errors import InvalidParametersError
from foldsmith.llm import frames
from foldsmith.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    sizes_to_offsets,
    rebatch_by_text_size,
)
from foldsmith.llm.pair_tiles import Pairs, count_frequent_pairs, encode_pair_keys
from foldsmith.operators.grouping import LookupTable, aggregate, join_lookup
from foldsmith.operators.ordering import with_running_aggregates
from foldsmith.runtime import Batches, map_batches, materialize, materialize_result

# Word delimiters, and delimiters that also end a phrase.
SPACES, STOPS = b" \t", b".,;:!?\n\v\f\r"
UNKNOWN_LANGUAGE = "und"

# The maximum score, given to a phrase whose two parts only ever occur together.
SCORE_SCALE = 1_000_000

# Size limit for broadcasting the most frequent entries of a ranking.
HEAD_BYTES = 16 * 2**20

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_STOP = np.isin(np.arange(256), list(STOPS))
_IS_LETTER = ~np.isin(np.arange(256), list(SPACES + STOPS))


@dataclass(frozen=True)
class PhraseSettings:
    """Phrase mining settings. Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times.

    A candidate is dropped as nested if a longer candidate containing it has at least ``nested_share`` of its count.
    """

    min_count: int = 30
    max_words: int = 4
    nested_share: float = 0.8

    def __post_init__(self) -> None:
        if self.min_count < 1 or self.max_words < 2 or self.nested_share <= 0:
            raise InvalidParametersError(
                f"phrases need two words or more, and a positive count and share: {self}"
            )


def mine_phrases(
    docs: DataFrame, settings: PhraseSettings = PhraseSettings()
) -> DataFrame:
    """Return all non-nested candidates: ``lang``, ``phrase``, its count ``a``, ``l``, ``r``, ``n`` and ``score``.

    All counts are per ``lang`` and include overlaps; ``n`` is the total word count. Splitting a phrase gives two
    parts with counts ``l`` and ``r``, scored by the Dice coefficient 2a / (l + r), in millionths rounded down.
    Each phrase uses its lowest-scoring split, with ties going to the earliest.

    Only A to Z are lower-cased, and phrases never span punctuation or a line break. A null language becomes ``und``.
    All rows are counted, including duplicates and rows without an id; blank texts contribute nothing.
    """
    return materialize_result(partial(_mine_candidates, docs, settings))


def get_top_phrases(phrases: DataFrame, per_language: int) -> DataFrame:
    """Return each language's top phrases with their ``rank``, by descending score, descending count, then byte order."""
    keyed_df = phrases.selectExpr("*", "-score AS by_score", "-a AS by_count")
    ranked_df = with_running_aggregates(
        keyed_df, ["lang"], ["by_score", "by_count", "phrase"], sums={"rank": "1"}
    )
    return ranked_df.where(f"rank <= {per_language}").select(
        "lang", "rank", *phrases.drop("lang").columns
    )


class _TokenBatch(NamedTuple):
    """Tokens (words or pairs) in text order. Token ``i`` is ``keys[codes[i]]``, with document hash ``lots[owners[i]]``.

    ``continues[i]`` is true if there is no boundary between token ``i`` and the previous token.
    """

    lots: np.ndarray
    keys: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    continues: np.ndarray


_TokenReader = Callable[[Batches], Iterator[_TokenBatch]]


@dataclass(frozen=True)
class _FrequencyRanking:
    """Tokens ranked by descending count. ``entries`` holds each ``key``, its count ``a`` and its zero-based ``rank``."""

    entries: DataFrame
    size: int
    n_occurrences: int

    @classmethod
    def of(cls, counts: DataFrame) -> _FrequencyRanking:
        keyed_df = counts.selectExpr(
            "*", "0 AS everything", "-a AS by_count", "sha2(key, 256) AS by_key"
        )
        sums = {"place": "1", "n_bytes": "length(key) + 8"}
        ranked_df = with_running_aggregates(
            keyed_df, ["everything"], ["by_count", "by_key"], sums=sums
        )
        entries_df = materialize(
            ranked_df.selectExpr(
                *counts.columns, "place - 1 rank", f"n_bytes <= {HEAD_BYTES} in_head"
            )
        )
        return cls(
            entries_df,
            *entries_df.selectExpr("count(*)", "coalesce(sum(a), 0)").first(),
        )

    @property
    def rank_type(self) -> np.dtype:
        return np.promote_types(np.int16, np.min_scalar_type(-self.size - 1))

    def encode(self, df: DataFrame, read: _TokenReader) -> DataFrame:
        """Return ``lot`` and the packed ``runs`` of ranks for each row with at least two adjacent ranked tokens."""
        head_keys = (
            self.entries.where("in_head")
            .select("rank", "key")
            .toArrow()
            .sort_by("rank")["key"]
        )
        head = df.sparkSession.sparkContext.broadcast(
            head_keys.combine_chunks().cast(pa.large_binary())
        )
        tail = lit(None).cast("array<struct<key: binary, rank: long>>")
        if len(head_keys) < self.size:
            tail_keys_df = map_batches(
                df, partial(_find_tail_keys, read, head), "lot long, key binary"
            ).distinct()
            matched_df = join_lookup(
                tail_keys_df,
                self.entries.where("NOT in_head").select("key", "rank"),
                ["key"],
            )
            tail_ranks_df = aggregate(
                matched_df, ["lot"], "collect_list(struct(key, rank)) AS tail"
            )
            df = join_lookup(df, tail_ranks_df, ["lot"], how="left")
            tail = col("tail")
        encode = partial(_encode_ranks, read, head, self.rank_type)
        return map_batches(df.withColumn("tail", tail), encode, "lot long, runs binary")


def _mine_candidates(docs: DataFrame, settings: PhraseSettings) -> DataFrame:
    lang = coalesce(
        make_valid_utf8(col("lang").cast("string")), lit(UNKNOWN_LANGUAGE)
    ).alias("lang")
    df = docs.select(xxhash64(frames.doc_key()).alias("lot"), lang, frames.text())
    read = _read_words
    words_df = aggregate(
        map_batches(df, _count_words, "key binary, a long"), ["key"], "sum(a) AS a"
    )
    words_df = materialize(words_df.where(f"a >= {settings.min_count}"))
    words_df = words_df.selectExpr(
        "*",
        "split(string(key), ' ', 2)[0] AS word",
        "split(string(key), ' ', 2)[1] AS lang",
    )
    ranking = _FrequencyRanking.of(words_df.where("word != ''"))
    unigram_sql = _phrase_stats_sql("lang", "array(word)", "array(a)", "array(a)")
    levels = [LookupTable.store(ranking.entries.selectExpr("rank", unigram_sql))]

    for n_words in range(2, settings.max_words + 1):
        runs_df = ranking.encode(df, read)
        is_last_level = n_words == settings.max_words
        df = runs_df if is_last_level else materialize(runs_df)
        read = partial(_read_pairs, ranking.rank_type)
        get_pairs = partial(_get_adjacent_ranks, ranking.rank_type)
        pairs_df = count_frequent_pairs(
            df.select("runs"), get_pairs, ranking.n_occurrences, settings.min_count
        )
        if is_last_level:
            pairs_df = frames.assign_unique_ids(pairs_df, "rank")
        else:
            ranking = _FrequencyRanking.of(materialize(pairs_df))
            pairs_df = ranking.entries
        levels.append(LookupTable.store(_join_subphrase_counts(pairs_df, levels[-1])))

    ngram_dfs = [level.frame for level in levels[1:]]
    pruned_dfs = [
        _drop_nested_phrases(shorter, longer, settings.nested_share)
        for shorter, longer in zip(ngram_dfs, ngram_dfs[1:])
    ]
    totals_df = words_df.where("word = ''").selectExpr("lang", "a AS n")
    scored_df = join_lookup(
        _score_phrases(reduce(DataFrame.unionByName, [*pruned_dfs, ngram_dfs[-1]])),
        totals_df,
        ["lang"],
        ["phrase"],
    )
    return scored_df.select("lang", "phrase", "a", "l", "r", "n", "score")


def _phrase_stats_sql(lang: str, words: str, starts: str, ends: str) -> str:
    """Build a phrase's SQL struct with prefix counts (``starts``, shortest first) and suffix counts (``ends``, longest first)."""
    return f"struct({lang} AS lang, {words} AS words, {starts} AS starts, {ends} AS ends) AS phrase"


def _join_subphrase_counts(pairs_df: DataFrame, subphrases: LookupTable) -> DataFrame:
    """Build each pair's phrase struct by joining its prefix and suffix (n-1)-grams."""
    pairs_df = pairs_df.select("rank", "left", "right", "a")
    pairs_df = subphrases.select("rank AS left", "phrase AS front").join(
        pairs_df, ["left"], ["right"]
    )
    pairs_df = subphrases.select("rank AS right", "phrase AS back").join(
        pairs_df, ["right"], ["left"]
    )
    exprs = (
        "array_prepend(back.words, front.words[0])",
        "array_append(front.starts, a)",
        "array_prepend(back.ends, a)",
    )
    return pairs_df.selectExpr(
        "rank", "left", "right", "a", _phrase_stats_sql("front.lang", *exprs)
    )


def _drop_nested_phrases(
    phrases: DataFrame, longer_df: DataFrame, nested_share: float
) -> DataFrame:
    """Drop nested phrases. Checking one-word extensions is enough, as longer ones are never more frequent."""
    max_counts_df = aggregate(
        longer_df.selectExpr("explode(array(left, right)) AS rank", "a"),
        ["rank"],
        "max(a) AS nested",
    )
    not_nested_sql = f"nested IS NULL OR nested < a * {Decimal(str(nested_share))}BD"
    return (
        join_lookup(phrases, max_counts_df, ["rank"], how="left")
        .where(not_nested_sql)
        .drop("nested")
    )


def _score_phrases(phrases: DataFrame) -> DataFrame:
    left_sql = "phrase.starts[cut - 1]"
    right_sql = "phrase.ends[cut]"
    score_sql = f"{2 * SCORE_SCALE}BD * a DIV ({left_sql} + {right_sql})"
    splits_sql = f"transform(sequence(1, size(phrase.words) - 1), cut -> struct({score_sql} score, cut, {left_sql} l, {right_sql} r))"
    scored_df = phrases.selectExpr(
        "phrase.lang",
        "array_join(phrase.words, ' ') phrase",
        "a",
        f"array_min({splits_sql}) lowest",
    )
    return scored_df.select(
        "lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score"
    )


def _read_words(batches: Batches) -> Iterator[_TokenBatch]:
    return map(_tokenise_batch, rebatch_by_text_size(batches))


def _tokenise_batch(step: pa.RecordBatch) -> _TokenBatch:
    """Tokenise a batch of texts into words, keyed as ``<word> <lang>``."""
    data, offsets = flatten_bytes(step["text"])
    is_letter = _IS_LETTER[data]
    follows_letter = np.concatenate([[False], is_letter])
    follows_letter[offsets] = False
    is_word_start = is_letter & ~follows_letter[:-1]
    starts = np.flatnonzero(is_word_start)
    letters = _LOWERCASE_TABLE[data[is_letter]]
    words = unflatten_bytes(
        letters, np.append(np.flatnonzero(is_word_start[is_letter]), len(letters))
    ).dictionary_encode()

    row_offsets = starts.searchsorted(offsets)
    continues = np.ones(len(starts) + 1, bool)
    continues[row_offsets] = continues[
        starts.searchsorted(np.flatnonzero(_IS_STOP[data]))
    ] = False
    row_idx = np.repeat(np.arange(len(step)), np.diff(row_offsets))

    langs = step["lang"].cast(pa.large_binary()).dictionary_encode()
    word_lang_ids = (
        words.indices.to_numpy().astype(np.int64) * len(step)
        + langs.indices.to_numpy()[row_idx]
    )
    codes, unique_ids = pd.factorize(word_lang_ids)
    word_idx, lang_idx = np.divmod(unique_ids, len(step))
    separator = pa.scalar(b" ", pa.large_binary())
    keys = pc.binary_join_element_wise(
        words.dictionary.take(word_idx), langs.dictionary.take(lang_idx), separator
    )
    return _TokenBatch(step["lot"].to_numpy(), keys, codes, row_idx, continues[:-1])


def _count_words(batches: Batches) -> Batches:
    """Yield partial word counts. The empty word is a sentinel key for a language's total word count."""
    for batch in rebatch_by_text_size(batches):
        tokens = _tokenise_batch(batch)
        yield pa.record_batch(
            {"key": tokens.keys.cast(pa.binary()), "a": np.bincount(tokens.codes)}
        )
        total_keys = pc.binary_join_element_wise(
            b"", batch["lang"].cast(pa.binary()), b" "
        )
        yield pa.record_batch(
            {"key": total_keys, "a": np.bincount(tokens.owners, minlength=len(batch))}
        )


def _unpack_ranks(
    rank_type: np.dtype, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened ranks and row offsets. The first rank of each run is bitwise inverted."""
    data, offsets = flatten_bytes(batch["runs"])
    return data.view(rank_type), offsets // rank_type.itemsize


def _get_adjacent_ranks(rank_type: np.dtype, batch: pa.RecordBatch) -> Pairs:
    ranks, _ = _unpack_ranks(rank_type, batch)
    left = ranks[:-1][ranks[1:] >= 0]
    right = ranks[ranks >= 0]
    return np.maximum(left, ~left), right


def _read_pairs(rank_type: np.dtype, batches: Batches) -> Iterator[_TokenBatch]:
    for batch in batches:
        ranks, offsets = _unpack_ranks(rank_type, batch)
        (left_codes, left_ranks), (right_codes, right_ranks) = map(
            pd.factorize, _get_adjacent_ranks(rank_type, batch)
        )
        codes, unique_pairs = pd.factorize(left_codes << 32 | right_codes)
        keys = encode_pair_keys(
            left_ranks[unique_pairs >> 32], right_ranks[unique_pairs & 0xFFFFFFFF]
        )
        right_positions = np.flatnonzero(ranks >= 0)
        row_idx = np.repeat(
            np.arange(len(batch)), np.diff(right_positions.searchsorted(offsets))
        )
        yield _TokenBatch(
            batch["lot"].to_numpy(),
            keys,
            codes,
            row_idx,
            ranks[right_positions - 1] >= 0,
        )


def _find_tail_keys(read: _TokenReader, head: Broadcast, batches: Batches) -> Batches:
    for tokens in read(batches):
        is_missing = ~pc.is_in(tokens.keys, head.value).to_numpy(zero_copy_only=False)[
            tokens.codes
        ]
        row_key_pairs = np.unique(
            tokens.owners[is_missing] << 32 | tokens.codes[is_missing]
        )
        keys = tokens.keys.take(row_key_pairs & 0xFFFFFFFF).cast(pa.binary())
        yield pa.record_batch({"lot": tokens.lots[row_key_pairs >> 32], "key": keys})


def _encode_ranks(
    read: _TokenReader, head: Broadcast, rank_type: np.dtype, batches: Batches
) -> Batches:
    for batch in batches:
        tail = batch["tail"].flatten()
        lookup_keys = pa.concat_arrays(
            [head.value, tail.field("key").cast(pa.large_binary())]
        )
        lookup_ranks = np.concatenate(
            [np.arange(len(head.value)), tail.field("rank"), [-1]]
        ).astype(rank_type)
        for tokens in read([batch]):
            ranks = lookup_ranks[
                pc.index_in(tokens.keys, lookup_keys).fill_null(-1).to_numpy()
            ][tokens.codes]
            is_pair_end = tokens.continues & (ranks >= 0) & np.roll(ranks >= 0, 1)
            is_in_pair = is_pair_end | np.roll(is_pair_end, -1)
            sizes = np.bincount(tokens.owners[is_in_pair], minlength=len(tokens.lots))
            packed = np.where(is_pair_end, ranks, ~ranks)[is_in_pair].view(np.uint8)
            runs = unflatten_bytes(
                packed, sizes_to_offsets(sizes) * rank_type.itemsize
            ).cast(pa.binary())
            yield pa.record_batch({"lot": tokens.lots, "runs": runs}).filter(sizes > 0)
