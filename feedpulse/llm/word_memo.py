"""A fixed-size cache of token ids for recently seen words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedpulse.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

# Uses about 70 MB with 16-bit token ids, half the memory of an equivalent dict.
SLOTS = 1_499_977

_MAX_WORD_BYTES = 24
_MAX_IDS_PER_WORD = 12
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)


class WordTokenCache:
    """A direct-mapped cache: each word hashes to one slot and evicts any existing entry.

    Lookups compare the full key, so hash collisions cannot cause false hits. Rows are padded with
    the maximum value of their dtype, which is never a valid UTF-8 byte or token id. Words that do
    not fit in a row are never cached.
    """

    def __init__(self, max_token_id: int):
        self._words = np.full((SLOTS, _MAX_WORD_BYTES), 0xFF, np.uint8).view(np.uint64)
        self._ids = np.zeros(
            (SLOTS, _MAX_IDS_PER_WORD), np.min_scalar_type(max_token_id + 1)
        )

    def ids_of(
        self,
        words: pa.Array,
        encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    ) -> pa.Array:
        """Return each word's token ids as bytes, calling ``encode`` on the cache misses.

        ``words`` must contain distinct, non-empty values.
        """
        data, offsets = flatten_bytes(words)
        keys = _to_padded_matrix(data, offsets, _MAX_WORD_BYTES).view(np.uint64)
        fits_key = np.diff(offsets) <= _MAX_WORD_BYTES
        slots = (keys @ _HASH_MULTIPLIERS) % len(self._words)
        is_miss = ~(fits_key & (self._words[slots] == keys).all(axis=1))
        cached_rows = self._ids[slots]
        ids, offsets = encode(words.filter(is_miss))

        cacheable = np.flatnonzero(
            fits_key[is_miss] & (np.diff(offsets) <= _MAX_IDS_PER_WORD)
        )
        write_slots, first_idx = np.unique(slots[is_miss][cacheable], return_index=True)
        self._words[write_slots] = keys[is_miss][cacheable[first_idx]]
        self._ids[write_slots] = _to_padded_matrix(
            ids.astype(cached_rows.dtype), offsets, _MAX_IDS_PER_WORD
        )[cacheable[first_idx]]

        is_token = cached_rows != np.iinfo(cached_rows.dtype).max
        cached_ids = to_binary_array(
            cached_rows[is_token].astype(ids.dtype),
            lengths_to_offsets(is_token.sum(axis=1)),
        )
        return pc.replace_with_mask(cached_ids, is_miss, to_binary_array(ids, offsets))


def _to_padded_matrix(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return a matrix with one row per item, truncated or padded to ``width`` values."""
    lengths = np.minimum(np.diff(offsets), width)
    rows = np.full((len(lengths), width), np.iinfo(values.dtype).max, values.dtype)
    rows[np.arange(width) < lengths[:, None]] = values[
        concat_ranges(offsets[:-1], lengths)
    ]
    return rows
