"""Tokenizer loading and fast, exact text encoding on Spark executors."""

from __future__ import annotations

import hashlib
import json
import os
import string
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from importlib import metadata
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from foldsmith.errors import InvalidParametersError
from foldsmith.llm.arrays import unflatten_bytes, flatten_bytes, sizes_to_offsets
from foldsmith.runtime import get_worker_cached, release_memory

LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
ID_TYPE = np.dtype("<u4")

# Limits for each Python worker's word cache: number of entries and bytes per word.
MAX_REMEMBERED_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 32
WORDS_PER_CALL = 128

# UTF-8 lead bytes of all whitespace characters.
WHITE_SPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
CLAUSE_MARKS = b",.;:!?"

# Normalizers and pre-tokenizers that use no context across a word start or a word-to-punctuation boundary.
COLLAPSE_WHITE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
WORD_NORMALIZERS = [{"type": "NFC"}, {"type": "Lowercase"}, COLLAPSE_WHITE_SPACE]
WORD_SPLITTERS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer backed by a tokenizers ``.json`` file or a sentencepiece ``.model`` file.

    The file content is serialized with the tasks, so executors do not need a local copy. Texts are
    encoded without added special tokens, truncation or padding.
    """

    library: str
    content: bytes = field(repr=False)
    separators: dict[str, int] | None = field(
        default=None, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        """Store the special tokens if word-level encoding is supported, so workers need not parse the JSON."""
        if self.library == "tokenizers" and _supports_word_encoding(
            config := json.loads(self.content)
        ):
            special_tokens = {
                token["content"]: token["id"] for token in config["added_tokens"]
            }
            object.__setattr__(self, "separators", special_tokens)

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> Tokenizer:
        """Load a tokenizer from an absolute path or a file name in ``folder`` (default: ``TOKENIZER_DIR``)."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", "")) / name
        if path.suffix not in LIBRARIES:
            raise InvalidParametersError(
                f"a tokenizer file ends in one of {sorted(LIBRARIES)}, unlike {name}"
            )
        return cls(LIBRARIES[path.suffix], path.read_bytes())

    @property
    def version(self) -> str:
        """A hash of the library name, library version and file content."""
        return hashlib.sha256(
            f"{self.library} {metadata.version(self.library)} ".encode() + self.content
        ).hexdigest()

    @property
    def collapses_white_space(self) -> bool:
        """Whether consecutive whitespace is encoded as a single space."""
        if self.library != "tokenizers":
            return False
        config = json.loads(self.content)
        return _supports_word_encoding(config) and COLLAPSE_WHITE_SPACE in _steps(
            config["normalizer"], "normalizers"
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        return get_worker_cached(self, partial(_build_encoder, self)).encode(texts)


def _steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _supports_word_encoding(config: dict) -> bool:
    """Check whether the config guarantees the same token ids when text is split into words and punctuation."""
    pre_tokenizer = next(iter(_steps(config["pre_tokenizer"], "pretokenizers")), {})
    return (
        any(supported.items() <= pre_tokenizer.items() for supported in WORD_SPLITTERS)
        and all(
            step in WORD_NORMALIZERS
            for step in _steps(config["normalizer"], "normalizers")
        )
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["normalized"]
            or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )


@dataclass(frozen=True)
class _TextEncoder:
    """Encoder that passes whole texts to the tokenizer library."""

    encode_strings: Callable[[list[str]], list[list[int]]]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = self.encode_strings(texts.to_pylist())
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), sizes_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )


class _WordEncoder:
    """Encoder that caches token ids per word. Most words in a corpus repeat, so this is many times faster."""

    def __init__(
        self,
        encode_strings: Callable[[list[str]], list[list[int]]],
        special_tokens: dict[str, int],
    ):
        self._encode_strings = encode_strings
        self._special_tokens = special_tokens
        self._known_words = self._known_ids = pa.array([], pa.binary())
        special_lead_bytes = [token.encode()[0] for token in special_tokens]
        all_bytes = np.arange(256)
        self._opens_word = ~np.isin(
            all_bytes, [*WHITE_SPACE_LEAD_BYTES, *special_lead_bytes]
        )
        self._ends_word = np.isin(
            all_bytes, list((string.ascii_letters + string.digits).encode())
        )
        self._is_mark = np.isin(
            all_bytes, list(set(CLAUSE_MARKS) - set("".join(special_tokens).encode()))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        boundaries = self._cuts(data, text_offsets)
        words = unflatten_bytes(data, boundaries).cast(pa.binary()).dictionary_encode()
        ids, word_offsets = flatten_bytes(
            self._encode_distinct(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            word_offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize,
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which to split the texts into words.

        Splits fall between texts, before a space or around a newline that precedes a word, and before
        punctuation that follows a word.
        """
        can_start_word = np.append(self._opens_word.take(data), False)
        is_boundary = np.zeros(len(data) + 1, bool)
        can_start_word[text_offsets] = False
        is_line_break = (data == ord("\n")) & can_start_word[1:]
        is_boundary[:-1] = (data == ord(" ")) & can_start_word[1:] | is_line_break
        is_boundary[1:] |= is_line_break
        is_boundary[1:-1] |= self._ends_word.take(data[:-1]) & self._is_mark.take(
            data[1:]
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, encoding and caching any cache misses."""
        indices = pc.index_in(self._known_words, value_set=words)
        cached_indices = indices.drop_null().to_numpy()
        cached_ids = self._known_ids.filter(indices.is_valid())
        new_indices = np.delete(np.arange(len(words)), cached_indices)
        new_words = words.take(new_indices)
        word_list = new_words.to_numpy(zero_copy_only=False).tolist()
        batches = (
            word_list[start : start + WORDS_PER_CALL]
            for start in range(0, len(word_list), WORDS_PER_CALL)
        )
        new_ids = pa.array(
            chain.from_iterable(map(self._encode_new, batches)), pa.binary()
        )
        self._remember(new_words, new_ids)
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.concatenate([cached_indices, new_indices]))
        )

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        """Cache short words. When full, evict the newest entries first, since common words tend to appear early."""
        retained = slice(
            None
            if len(self._known_words) < MAX_REMEMBERED_WORDS
            else 3 * MAX_REMEMBERED_WORDS // 4
        )
        is_short = pc.less_equal(pc.binary_length(words), MAX_CACHED_WORD_BYTES)
        self._known_words, self._known_ids = (
            pa.concat_arrays([cached[retained], new.filter(is_short)])
            for cached, new in ((self._known_words, words), (self._known_ids, ids))
        )

    def _encode_new(self, words: list[bytes]) -> list[bytes]:
        """Encode uncached words, joining them with a special token where safe to avoid per-string overhead."""
        joined_text = b"".join(words).decode()
        if not self._special_tokens or any(
            token[0] in joined_text for token in self._special_tokens
        ):
            return [
                np.array(ids, ID_TYPE).tobytes()
                for ids in self._encode_strings(list(map(bytes.decode, words)))
            ]
        separator, separator_id = next(iter(self._special_tokens.items()))
        ids = np.array(
            self._encode_strings([separator.encode().join(words).decode()])[0], ID_TYPE
        )
        packed, id_size = ids.tobytes(), ID_TYPE.itemsize
        sep_offsets = (id_size * np.flatnonzero(ids == separator_id)).tolist()
        return [
            packed[offset + id_size : end]
            for offset, end in pairwise([-id_size, *sep_offsets, len(packed)])
        ]


def _build_encoder(tokenizer: Tokenizer) -> _TextEncoder | _WordEncoder:
    if tokenizer.library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.content)
        return _TextEncoder(lambda strings: processor.encode(strings, num_threads=1))

    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    hf_tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer.content)
    hf_tokenizer.no_truncation()
    hf_tokenizer.no_padding()
    release_memory()

    def encode_strings(strings: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in hf_tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]

    if tokenizer.separators is None:
        return _TextEncoder(encode_strings)
    return _WordEncoder(encode_strings, tokenizer.separators)
