"""Tokenize text with a `tokenizers` file, encoding each distinct word once when the output is provably identical."""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starmill.llm.arrays import lengths_to_offsets, to_list_array, get_bytes_and_offsets
from starmill.llm.word_memo import WordCache

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
_MEMO_BYTES = 48 << 20
_WORDS_PER_STRING = 64
_LATIN_LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-ɏ]"
# The pre-tokenizer regex never splits a space followed by Latin letters, so it can be skipped for such words.
_PLAIN_WORD_PATTERN = f"^ {_LATIN_LETTER_PATTERN}+$"
_ID_LIST_TYPE = pa.list_(pa.uint32())

# Non-ASCII Unicode whitespace code points.
_MULTIBYTE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_IS_MULTIBYTE_SPACE_SUFFIX = np.zeros(1 << 16, bool)
_IS_MULTIBYTE_SPACE_SUFFIX[
    [int.from_bytes(chr(code_point).encode()[-2:]) for code_point in _MULTIBYTE_SPACES]
] = True
_LATIN_LETTERS = re.findall(_LATIN_LETTER_PATTERN, "".join(map(chr, range(0x250))))
_IS_LATIN_LETTER = np.zeros(1 << 16, bool)
_IS_LATIN_LETTER[[int.from_bytes(letter.encode()) for letter in _LATIN_LETTERS]] = True


class Encoder:
    """A tokenizer that is loaded on the driver and serialized to the executors.

    `path` defaults to the byte-level BPE in the `TOKENIZER_DIR` directory. No special tokens are added, and padding
    and truncation are disabled. Broadcast the encoder so that each worker reuses its word cache across tasks.
    """

    def __init__(self, path: str | os.PathLike | None = None):
        file = Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER_FILE)
        self._definition = file.read_text(encoding="utf-8")
        self._by_word = _never_merges_across_words(json.loads(self._definition))
        self.version = (
            f"{file.stem}@{hashlib.sha256(self._definition.encode()).hexdigest()[:12]}"
        )
        vocabulary = self._tokenizer.get_vocab()
        self.id_limit = max(vocabulary.values()) + 1
        self._id_bytes = np.zeros(self.id_limit, np.int32)
        self._id_bytes[[*vocabulary.values()]] = [*map(len, vocabulary)]
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._id_bytes[token_id] = len(token.content.encode())

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not isinstance(value, Tokenizer | WordCache)
        }

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(_MEMO_BYTES)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark gives each task one core, so the library's own threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _without_pattern(self) -> Tokenizer:
        tokenizer = Tokenizer(self._tokenizer.model)
        tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. `texts` must not contain nulls."""
        if not self._by_word:
            return _encode_batch(self._tokenizer, texts)
        data, text_offsets = get_bytes_and_offsets(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = _split_at_offsets(data, word_offsets).dictionary_encode()
        ids = self._memo.recall(words.dictionary, self._encode_new).take(words.indices)
        return to_list_array(
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
            ids.values,
        )

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_ids = self._encode_words(self._without_pattern, words.filter(is_plain))
        other_ids = self._encode_words(self._tokenizer, words.filter(~is_plain))
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, other_ids]).take(indices)

    def _encode_words(self, tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
        """Encode concatenated words to reduce overhead, then split the ids by word using each token's byte length.

        If no token spans two words, the result matches encoding each word separately, which is the fallback otherwise.
        """
        data, offsets = get_bytes_and_offsets(words)
        is_split = ~np.isin(
            offsets, _find_word_boundaries(data, offsets[:0]), kind="table"
        )
        is_split[::_WORDS_PER_STRING] = True
        ids = _encode_batch(
            tokenizer, _split_at_offsets(data, offsets[is_split])
        ).flatten()
        token_offsets = lengths_to_offsets(self._id_bytes.take(ids.to_numpy()))
        list_offsets = np.searchsorted(token_offsets, offsets)
        return (
            to_list_array(list_offsets, ids)
            if (token_offsets[list_offsets] == offsets).all()
            else _encode_batch(self._tokenizer, words)
        )


def _encode_batch(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)


def _never_merges_across_words(definition: dict) -> bool:
    """Return whether every byte maps to exactly one token and no token crosses a `_find_word_boundaries` offset.

    The byte-level pre-tokenizer regex splits at all of those offsets and has no lookbehind.
    """
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and "merges" in model
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "ignore_merges",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and all(map(_is_word_local_token, definition.get("added_tokens", [])))
    )


def _is_word_local_token(token: dict) -> bool:
    """Return whether an added token is context-independent, is never split, and cannot occur inside a plain word."""
    boundary_or_plain = re.search(
        rf"\s|{_LATIN_LETTER_PATTERN}[!-/:;?]|^{_LATIN_LETTER_PATTERN}+$",
        token["content"],
    )
    return not boundary_or_plain and not any(
        map(token.get, ("lstrip", "rstrip", "single_word"))
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split `data` into words.

    These are the given `offsets`, each space or line feed after non-whitespace, and punctuation after a Latin letter.
    """
    before, after = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((after == ord(" ")) | (after == ord("\n"))) & (
        before > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[after_multibyte] = ~_IS_MULTIBYTE_SPACE_SUFFIX[
        data[after_multibyte - 2].astype(np.int64) << 8 | data[after_multibyte - 1]
    ]
    punct_offsets = (
        np.flatnonzero(
            (after - ord("!") <= ord("/") - ord("!"))
            | (after - ord(":") < 2)
            | (after == ord("?"))
        )
        + 1
    )
    prev_bytes = data[punct_offsets - 1].astype(np.int64)
    is_boundary[punct_offsets] = _IS_LATIN_LETTER[
        np.where(
            prev_bytes < 0x80,
            prev_bytes,
            data[punct_offsets - 2].astype(np.int64) << 8 | prev_bytes,
        )
    ]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
