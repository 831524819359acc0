"""Word-by-word encoding must produce exactly the same token IDs as the reference libraries do for full texts."""

import json
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldsmith.errors import InvalidParametersError
from foldsmith.llm import tokenizing
from foldsmith.llm.tokenizing import Tokenizer
from tests.llm.made_corpus import library_encoder

FRAGMENTS = [
    *" \n\t\r\v\x1c\x85\xa0  　᠎​\x00",
    *",.;:!?'-_<|>…",
    *(
        "a",
        "The",
        "s",
        "ll",
        "re",
        "9",
        "42",
        "é",
        "é",
        "̸",
        "ΟΔΟΣ",
        "İ",
        "日本",
        "😀",
    ),
    *(
        "  ",
        "\n\n",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|endoftext|",
    ),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
    | st.text(max_size=9),
    max_size=6,
)

read = cache(Tokenizer.read)


def encode(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    ids, offsets = tokenizer.encode(pa.array(["sliced off", *texts], pa.string())[1:])
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:])[:-1]]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
def test_token_ids_match_reference_library_for_edge_cases(name, texts):
    assert encode(read(name), texts) == list(map(library_encoder(name), texts))


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 30)
    for start in range(0, 900, 300):
        texts = [" ".join(f"w{i}, the" for i in range(start, start + 400))]
        assert encode(read("byte_bpe_50k.json"), texts) == list(
            map(library_encoder("byte_bpe_50k.json"), texts)
        )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(read("byte_bpe_50k.json").content)
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    path = str(tmp_path / "prefixed.json")
    texts = ["one, two\nthree"]
    assert encode(Tokenizer.read(path), texts) == list(
        map(library_encoder(path), texts)
    )


def test_rejects_unsupported_file_format():
    with pytest.raises(InvalidParametersError):
        Tokenizer.read("byte_bpe_50k.tiktoken")
