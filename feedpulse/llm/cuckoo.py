"""A cuckoo filter, based on Fan et al., "Cuckoo filter: practically better than Bloom" (2014)."""

from __future__ import annotations

import struct
from collections.abc import Collection, Iterator

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500
_EMPTY_SLOT = 0


class CuckooFilter:
    """An approximate set that stores each 16-bit fingerprint in one of two four-slot buckets.

    It has no false negatives and a false positive rate of about 1 in 8,000. The bucket index and
    fingerprint come from a digest's last six bytes. ``cells`` is the number of buckets.
    """

    def __init__(self, num_buckets: int):
        if num_buckets < 1 or num_buckets & (num_buckets - 1):
            raise ValueError(
                f"the number of cells must be a power of two, not {num_buckets}"
            )
        self.cells = num_buckets
        self._slots = [_EMPTY_SLOT] * (num_buckets * _SLOTS_PER_BUCKET)

    @classmethod
    def holding(cls, digests: Collection[bytes], num_buckets: int) -> CuckooFilter:
        """Build a filter from distinct digests, doubling ``num_buckets`` until they all fit."""
        while num_buckets * _SLOTS_PER_BUCKET < len(digests) or not all(
            map((cuckoo_filter := cls(num_buckets)).add, digests)
        ):
            num_buckets *= 2
        return cuckoo_filter

    @classmethod
    def repeats(cls, digests: Collection[bytes]) -> Iterator[bytes]:
        """Insert digests in order, yielding every duplicate and occasional false positives."""
        seen = cls(2 ** (len(digests) // _SLOTS_PER_BUCKET).bit_length())
        inserted = []
        for digest in digests:
            if digest in seen:
                yield digest
                continue
            inserted.append(digest)
            if not seen.add(digest):
                seen = cls.holding(inserted, 2 * seen.cells)

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        """Deserialize a filter from the output of ``to_bytes``."""
        slots = np.frombuffer(data, "<u2").tolist()
        cuckoo_filter = cls(len(slots) // _SLOTS_PER_BUCKET)
        cuckoo_filter._slots = slots
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        """Serialize the filter using two bytes per slot."""
        return np.array(self._slots, "<u2").tobytes()

    def __contains__(self, digest: bytes) -> bool:
        bucket, fingerprint = self._locate(digest)
        return (
            self._find(fingerprint, bucket, self._other(bucket, fingerprint))
            is not None
        )

    def add(self, digest: bytes) -> bool:
        """Insert a digest and return whether it succeeded.

        On overflow a fingerprint is lost, so the filter must be rebuilt if this returns False.
        """
        bucket, fingerprint = self._locate(digest)
        for kick in range(_MAX_KICKS):
            slot = self._find(_EMPTY_SLOT, bucket, self._other(bucket, fingerprint))
            if slot is not None:
                self._slots[slot] = fingerprint
                return True
            slot = bucket * _SLOTS_PER_BUCKET + (fingerprint + kick) % _SLOTS_PER_BUCKET
            fingerprint, self._slots[slot] = self._slots[slot], fingerprint
            bucket = self._other(bucket, fingerprint)
        return False

    def remove(self, digest: bytes) -> None:
        """Delete a digest that is known to have been inserted."""
        bucket, fingerprint = self._locate(digest)
        self._slots[
            self._find(fingerprint, bucket, self._other(bucket, fingerprint))
        ] = _EMPTY_SLOT

    def _locate(self, digest: bytes) -> tuple[int, int]:
        bucket, fingerprint = struct.unpack("<IH", digest[-6:])
        return bucket % self.cells, fingerprint or 1

    def _other(self, bucket: int, fingerprint: int) -> int:
        """Return a fingerprint's alternate bucket, given either of its two buckets."""
        return (bucket ^ (fingerprint * 0x5BD1E995 >> 8)) % self.cells

    def _find(self, value: int, *buckets: int) -> int | None:
        for bucket in buckets:
            slots = self._slots[
                bucket * _SLOTS_PER_BUCKET : (bucket + 1) * _SLOTS_PER_BUCKET
            ]
            if value in slots:
                return bucket * _SLOTS_PER_BUCKET + slots.index(value)
        return None
