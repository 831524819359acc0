"""Small test corpora and embedding tables. All content, including credentials and insults, is synthetic."""

from __future__ import annotations

import io
import os
import random
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from functools import cache
from itertools import accumulate, product
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an er in ol um".split()
VOCABULARY = "the of and to a in is".split() + [
    "".join(word) for n in (2, 3) for word in product(SYLLABLES, repeat=n)
]
ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))

# Added to every table to expose name collisions with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """doc doc_key draw row_no n_rows size length offset piece score kept words matches spans hits cuts parts
              node root digest family new_text count owner start target taken rank part _slice _salt""".split()

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def generate_text(seed: object, n_words: int) -> str:
    """Generate sentences of synthetic words with Zipf-distributed frequencies, as in natural language."""
    rng, sentences = random.Random(str(seed)), []
    words = rng.choices(VOCABULARY, cum_weights=ZIPF_CUM_WEIGHTS, k=n_words)
    for start in range(0, n_words, 11):
        sentences.append(
            " ".join(words[start : start + 11]).capitalize()
            + rng.choice([". ", ". ", ".\n"])
        )
    return "".join(sentences).rstrip()


def split_words(text: str | None) -> list[bytes]:
    """Split on ASCII whitespace only."""
    return (text or "").encode().split()


def replace_words(text: str, positions: Iterable[int], marker: object = "") -> str:
    words = text.split()
    for position in positions:
        words[position] = f"changed{marker}x{position}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, blank and very long text, non-ASCII text, and duplicate rows and IDs."""
    return [
        (9000, None, "a", "en"),
        (9001, "", "a", "en"),
        (9002, " \n\t\v\f\r ", "b", None),
        (9003, "One", None, "en"),
        (9004, "two\xa0words 日本語😀", "é", "ja"),
        (9005, generate_text("long", 40_000), "b", "en"),
        *[(9006, generate_text("repeated", 70), "a", "en")] * 3,
        (9007, generate_text("first", 60), "B", "en"),
        (9007, generate_text("second", 60), "B", "en"),
        (None, generate_text("no id", 60), None, None),
    ]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples, optionally extended with ``source`` and ``lang``."""
    rows = [(*row, *("a", "en")[len(row) - 2 :]) for row in rows]
    columns = {
        name: [row[i] for row in rows]
        for i, name in enumerate(("doc_id", "text", "source", "lang"))
    }
    columns["n_chars"] = [
        None if text is None else len(text) for text in columns["text"]
    ]
    return _create_dataframe(
        spark,
        columns,
        "doc_id long, text string, source string, lang string, n_chars long",
    )


def embeddings(
    spark: SparkSession, rows: Sequence[tuple], element_type: str = "double"
) -> DataFrame:
    """Create a DataFrame from ``(vec_id, embedding, label)`` tuples."""
    columns = {
        name: [row[i] for row in rows]
        for i, name in enumerate(("vec_id", "embedding", "label"))
    }
    return _create_dataframe(
        spark, columns, f"vec_id long, embedding array<{element_type}>, label int"
    )


def _create_dataframe(
    spark: SparkSession, columns: dict[str, list], ddl: str
) -> DataFrame:
    df = spark.createDataFrame(pa.table(columns), ddl).coalesce(3)
    return df.selectExpr(
        "*", *(f"'own {name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order based only on their values."""
    return sort_rows(tuple(row) for row in df.select(*columns or df.columns).collect())


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def compute_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest ID in each node's connected component. Edges are pairs of indices into ``ids``."""
    components = [{position} for position in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            for node in (merged := components[left] | components[right]):
                components[node] = merged
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]


@cache
def library_encoder(name: str) -> Callable[[str], list[int]]:
    path = str(Path(os.environ["TOKENIZER_DIR"]) / name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
