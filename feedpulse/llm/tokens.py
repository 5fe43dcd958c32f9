"""Text tokenization using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from feedpulse.llm.batches import to_binary_array, flatten_bytes, lengths_to_offsets
from feedpulse.llm.word_memo import WordTokenCache

# Storage format of a ``token_ids`` column: packed little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
END_ID = 2
ENCODE_BYTES = 2**20

_WORDS_PER_STRING = 64
_STRINGS_PER_CALL = 256
# Covers the UTF-8 lead byte of every Unicode whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def make_encoder_factory(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Callable[[], Encoder]:
    """Return a function that lazily creates one encoder per worker.

    The tokenizer definition is broadcast, so executors do not need access to the file.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
        state = broadcast_state.value
        if "encoder" not in state:
            # Avoid oversubscription: Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = Encoder(state["definition"], end_id)
        return state["encoder"]

    return get_encoder


class Encoder:
    """Encodes texts like ``Tokenizer.encode(text, add_special_tokens=False)`` and appends ``end_id``.

    Byte-level BPE never merges across the space before a word, so with such a vocabulary texts are
    split at those spaces and each distinct word is encoded once. Other vocabularies fall back to
    encoding whole texts.
    """

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        vocabulary = self._tokenizer.get_vocab()
        self.id_bits = max(1, end_id, *vocabulary.values()).bit_length()

        config = json.loads(definition)
        self._by_word = _splits_before_words(config)
        self._starts_word = np.ones(256, bool)
        self._starts_word[_WHITESPACE_LEAD_BYTES] = False
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token in config["added_tokens"]:
            content = token["content"].encode()
            self._starts_word[content[0]] = False
            self._token_bytes[token["id"]] = len(content)

        self._memo = WordTokenCache(max(vocabulary.values()))

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        ids, offsets = (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_whole(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        id_chunks = [np.empty(0, TOKEN_ID_DTYPE)]
        lengths = []
        for start in range(0, len(texts), _STRINGS_PER_CALL):
            strings = (
                texts.slice(start, _STRINGS_PER_CALL)
                .cast(pa.large_string())
                .to_pylist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_chunks.append(
                np.fromiter(
                    chain.from_iterable(enc.ids for enc in encodings), TOKEN_ID_DTYPE
                )
            )
            lengths += map(len, encodings)
        return np.concatenate(id_chunks), lengths_to_offsets(
            np.array(lengths, np.int64)
        )

    def _encode_by_word(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = self._word_starts(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        encoded = self._memo.ids_of(words.dictionary, self._encode_words)
        ids, offsets = flatten_bytes(encoded.take(words.indices))
        return (
            ids.view(TOKEN_ID_DTYPE),
            offsets[np.searchsorted(word_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_start = np.zeros(len(data) + 1, bool)
        is_start[:-2] = (data[:-1] == ord(" ")) & self._starts_word[data[1:]]
        return is_start

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode several words per string, then recover per-word offsets from token byte lengths."""
        data, offsets = flatten_bytes(words)
        is_string_start = ~self._word_starts(data)[offsets]
        is_string_start[:-1] |= np.diff(offsets) == 1
        is_string_start[::_WORDS_PER_STRING] = True
        ids, _ = self._encode_whole(to_binary_array(data, offsets[is_string_start]))
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)


def _splits_before_words(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )
