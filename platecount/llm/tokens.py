"""Subword tokenization using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from platecount.llm.arrays import RaggedArray, from_binary, to_list_array
from platecount.llm.words import EncodedWords

TOKEN_ID_DTYPE = np.dtype("<u4")

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Limits on each worker's word-to-token-ids cache, which keep it to about 80 MB.
_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 32

# Words of Latin-1 letters can skip the normaliser and pre-tokenizer, which dominate tokenization
# time. Their ids are case-insensitive and unaffected by a trailing period or comma.
_LETTERS_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
_IS_PLAIN_WORD = re.compile(_LETTERS_PATTERN).fullmatch

_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_CODEPOINT = {
    byte: 256 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)
}

_PROBE_TEXT = " One,  two.\n\nthree's\t4 (five) Àß tíñe \r\n"


def default_vocabulary_path() -> str:
    """Return the path of the default vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class SubwordTokenizer:
    """A tokenizer for Spark tasks. Its definition is broadcast, so executors need no local file."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        definition = Path(path or default_vocabulary_path()).read_text(encoding="utf-8")
        self.size = Tokenizer.from_str(definition).get_vocab_size()
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> RaggedArray:
        """Encode full texts as a ragged array of token ids, appending ``end_id`` to each if given.

        Null texts are treated as empty.
        """
        encoded = _get_encoder(self._definition.value).encode(texts)
        if end_id is not None:
            encoded = pc.binary_join_element_wise(encoded, pack("<I", end_id), b"")
        return from_binary(encoded, TOKEN_ID_DTYPE)


class _Encoder:
    """Encodes each distinct word once if a probe text shows this is safe, otherwise whole texts.

    Per-word encoding is safe if the tokenizer ignores case and whitespace and splits off
    punctuation.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._known: dict[bytes, bytes] = {}
        (probe_ids,) = self._encode_words(pa.array([_PROBE_TEXT])).to_pylist()
        self._by_word = probe_ids == self._text_ids(_PROBE_TEXT.encode())

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        if self._by_word:
            return self._encode_words(texts)
        raw_texts = texts.fill_null("").cast(pa.binary()).to_pylist()
        return pa.array(map(self._text_ids, raw_texts), pa.binary())

    def _encode_words(self, texts: pa.Array) -> pa.BinaryArray:
        words = EncodedWords.of(texts)
        normalized = pc.ascii_lower(words.vocabulary)
        for punctuation in ".,":
            normalized = pc.replace_substring(
                normalized, punctuation, f" {punctuation}"
            )
        is_plain = pc.match_substring_regex(
            words.vocabulary, f"^{_LETTERS_PATTERN}[.,]?$"
        )
        parts = EncodedWords.of(pc.if_else(is_plain, normalized, words.vocabulary))
        return _concat_word_token_ids(
            words,
            _concat_word_token_ids(parts, self._look_up(parts.spellings().tolist())),
        )

    def _look_up(self, words: list[bytes]) -> pa.BinaryArray:
        cached_ids = list(map(self._known.get, words))
        if len(self._known) >= _CACHED_WORDS and cached_ids.count(None) > 0.75 * len(
            words
        ):
            self._known.clear()  # The cache is full and mostly misses, e.g. after a language change
        token_ids = [
            ids or self._word_ids(word) for ids, word in zip(cached_ids, words)
        ]
        return pa.array(token_ids, pa.binary())

    def _word_ids(self, word: bytes) -> bytes:
        if plain_match := _IS_PLAIN_WORD(word.decode(errors="replace")):
            token_ids = [
                token.id
                for token in self._merge(_to_byte_level(plain_match[0].lower()))
            ]
            packed_ids = pack(f"<{len(token_ids)}I", *token_ids)
        else:
            packed_ids = self._text_ids(word)
        if len(self._known) < _CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_BYTES:
            self._known[word] = packed_ids
        return packed_ids

    def _text_ids(self, text: bytes) -> bytes:
        decoded = text.decode(errors="replace")
        (encoding,) = self._tokenizer.encode_batch_fast(
            [decoded], add_special_tokens=False
        )
        return pack(f"<{len(encoding)}I", *encoding.ids)


def _to_byte_level(word: str) -> str:
    """Convert a plain word to byte-level form, with one printable character per UTF-8 byte."""
    return (
        word
        if word.isascii()
        else word.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Each Spark task has only one core
    return _Encoder(definition)


def _concat_word_token_ids(
    words: EncodedWords, ids_by_word: pa.BinaryArray
) -> pa.BinaryArray:
    """Build each text's token ids by concatenating those of its words."""
    return pc.binary_join(
        to_list_array(ids_by_word.take(words.codes), words.bounds), b""
    )
