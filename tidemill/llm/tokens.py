"""Tokenise documents and split the token ids into pieces no longer than a training sequence."""

from __future__ import annotations

import json
import os
import string
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tidemill.llm import arrays, corpus

TOKEN_ID_DTYPE = np.dtype("<u4")
REMEMBERED_BYTES = 32 << 20
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

_WORD_CACHE_SCHEMA = pa.schema({"word": pa.large_string(), "ids": pa.large_binary()})
_TEXTS_PER_CALL = 1000
# The possible leading bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_PUNCTUATION_BYTES = b".,;:!?"


def pieces(
    docs_df: DataFrame, tokenizer_path: str, max_length: int, eos_token_id: int
) -> DataFrame:
    """Tokenise each document, append ``eos_token_id``, and split it into pieces of at most ``max_length`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32). Only a document's first
    piece can be shorter than ``max_length``. A null or empty text yields just the EOS token. Rows are processed
    independently, so duplicate rows yield duplicate pieces and null ids are preserved. Other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        # Workers reuse a broadcast value across tasks, so the word cache stored in it persists too.
        tokenizer_state = docs_df.sparkSession.sparkContext.broadcast((file.read(), []))

    def encode_and_split(batches: arrays.BatchIterator) -> arrays.BatchIterator:
        encoder = CachingEncoder(*tokenizer_state.value)
        eos, empty_separator = (
            pa.scalar(ids.tobytes(), pa.large_binary())
            for ids in (TOKEN_ID_DTYPE.type(eos_token_id), np.empty(0))
        )
        for batch in batches:
            ids_with_eos = pc.binary_join_element_wise(
                encoder.encode(batch["text"]), eos, empty_separator
            )
            yield _split_into_pieces(batch["doc_id"], ids_with_eos, max_length)

    return arrays.map_text_batches(
        corpus.select_hashed_texts(docs_df).select("doc_id", "text"),
        encode_and_split,
        PIECE_SCHEMA,
    )


class CachingEncoder:
    """A tokenizer wrapper that caches the token ids of each distinct word.

    Tokens from a byte-level tokenizer never cross a word boundary, so a text's ids are the concatenation
    of its words' ids. Any other kind of tokenizer bypasses the cache and encodes whole texts.
    """

    def __init__(self, tokenizer_json: str, word_cache: list[pa.RecordBatch]):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = word_cache
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        self._by_word = (
            not config["normalizer"]
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
            and not any(
                set(token["content"].encode()) & set(b" \n" + _PUNCTUATION_BYTES)
                for token in added_tokens
            )
        )
        self._opens_word = ~_build_byte_mask(
            _WHITESPACE_LEAD_BYTES
            + bytes(token["content"].encode()[0] for token in added_tokens)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, packed as bytes."""
        if not self._by_word:
            return self._ask(texts)
        text_offsets, data = _parts(texts.cast(pa.large_binary()))
        word_offsets = self._word_starts(data, text_offsets)
        words = _array_from_buffers(
            word_offsets, data, pa.large_string()
        ).dictionary_encode()
        id_offsets, ids = _parts(self._recall(words.dictionary).take(words.indices))
        return _array_from_buffers(
            id_offsets[np.searchsorted(word_offsets, text_offsets)],
            ids,
            pa.large_binary(),
        )

    def _word_starts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Find word start offsets: a space before a visible character, punctuation after a letter, or a new line."""
        interior = data[1:-1]
        spaces, newlines = (np.flatnonzero(interior == byte) + 1 for byte in b" \n")
        punctuation = np.flatnonzero(_build_byte_mask(_PUNCTUATION_BYTES)[interior]) + 1
        is_start = np.zeros(len(data) + 1, bool)
        is_start[text_offsets] = True
        is_start[spaces[self._opens_word[data[spaces + 1]]]] = True
        is_start[
            punctuation[
                _build_byte_mask(string.ascii_letters.encode())[data[punctuation - 1]]
            ]
        ] = True
        is_start[
            newlines[
                _build_byte_mask(_PUNCTUATION_BYTES)[data[newlines - 1]]
                & self._opens_word[data[newlines + 1]]
            ]
            + 1
        ] = True
        return np.flatnonzero(is_start)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding and caching any cache misses."""
        cache = pa.Table.from_batches(self._known, _WORD_CACHE_SCHEMA)
        hits = cache.filter(pc.is_in(cache["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        new_entries = pa.record_batch([misses, self._ask(misses)], _WORD_CACHE_SCHEMA)
        self._known.append(new_entries)
        if cache.nbytes + new_entries.nbytes > REMEMBERED_BYTES:
            # Evict the newest entries, since words seen early tend to be the most frequent.
            del self._known[len(self._known) // 2 :]
        lookup = pa.concat_batches([*hits.to_batches(), new_entries])
        return lookup["ids"].take(pc.index_in(words, lookup["word"]))

    def _ask(self, texts: pa.Array) -> pa.Array:
        packed_ids = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL].to_pylist()
            id_lists = (
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )
            packed_ids += [struct.pack(f"<{len(ids)}I", *ids) for ids in id_lists]
        return pa.array(packed_ids, pa.large_binary())


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.Array, max_length: int
) -> pa.RecordBatch:
    offsets, data = _parts(encoded)
    token_counts = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize
    doc_indices, piece_indices = arrays.expand_counts(-(-token_counts // max_length))
    ends = (token_counts[doc_indices] - 1) % max_length + 1 + piece_indices * max_length
    starts = np.maximum(ends - max_length, 0)
    ids = _array_from_buffers(
        np.r_[offsets[doc_indices] + starts * TOKEN_ID_DTYPE.itemsize, len(data)],
        data,
        pa.large_binary(),
    )
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        starts,
        ends - starts,
        ids.cast(pa.binary()),
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def _parts(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the array's zero-based offsets, including the final end offset, and its data bytes."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _array_from_buffers(
    offsets: np.ndarray, data: np.ndarray, kind: pa.DataType
) -> pa.Array:
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
