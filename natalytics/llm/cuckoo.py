"""A cuckoo filter: a compact set of 64-bit hashes that supports deletion, with false positives but no false negatives."""

from __future__ import annotations

import numpy as np

from natalytics.llm.text import mix64

SLOTS_PER_BUCKET = 4

_MAX_KICKS = 500


class CuckooFilter:
    """Stores each hash as a 16-bit fingerprint in one of two buckets, with a false positive rate of about 1 in 8,000.

    Fingerprints that cannot be placed overflow into a stash, so an overfull filter slows down but never loses entries.
    """

    def __init__(self, buckets: int, content: bytes = b"") -> None:
        """Create an empty filter with the given number of buckets, or restore one from `to_bytes` output in ``content``."""
        table_bytes = 2 * SLOTS_PER_BUCKET * buckets
        self._slots = (
            np.frombuffer(content[:table_bytes] or bytes(table_bytes), "<u2")
            .reshape(buckets, -1)
            .copy()
        )
        self._stash: list[int] = np.frombuffer(content[table_bytes:], "<i8").tolist()

    def to_bytes(self) -> bytes:
        """Serialize the filter as its slots followed by its stash."""
        return self._slots.tobytes() + np.array(self._stash, "<i8").tobytes()

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's alternate bucket. The mapping is its own inverse."""
        return (
            (mix64(fingerprints.astype(np.uint64)) >> 1).view(np.int64) - buckets
        ) % len(self._slots)

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = hashes.view(np.uint64)
        fingerprints = ((hashes >> 48) % 0xFFFF + 1).view(np.int64)
        buckets = (hashes % len(self._slots)).view(np.int64)
        return fingerprints, buckets, self._other(buckets, fingerprints)

    def _swap(self, buckets: tuple[int, int], old: int, new: int) -> bool:
        for bucket in buckets:
            slots = self._slots[bucket].tolist()
            if old in slots:
                self._slots[bucket, slots.index(old)] = new
                return True
        return False

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter."""
        fingerprints, bucket, alt_bucket = self._locate(hashes)
        in_slot = (self._slots[bucket] == fingerprints[:, None]) | (
            self._slots[alt_bucket] == fingerprints[:, None]
        )
        return in_slot.any(axis=1) | np.isin(
            np.minimum(bucket, alt_bucket) << 16 | fingerprints, self._stash
        )

    def add(self, hashes: np.ndarray) -> None:
        """Insert the hashes, evicting existing fingerprints to their alternate buckets as needed."""
        rng = np.random.default_rng(0)
        for fingerprint, bucket, alt_bucket in np.column_stack(
            self._locate(hashes)
        ).tolist():
            for _ in range(_MAX_KICKS):
                if self._swap((bucket, alt_bucket), 0, fingerprint):
                    break
                slot = alt_bucket, rng.integers(SLOTS_PER_BUCKET)
                fingerprint, self._slots[slot] = int(self._slots[slot]), fingerprint
                bucket = alt_bucket
                alt_bucket = self._other(
                    np.array([alt_bucket]), np.array([fingerprint])
                ).item()
            else:
                self._stash.append(min(bucket, alt_bucket) << 16 | fingerprint)

    def remove(self, hashes: np.ndarray) -> None:
        """Remove the hashes. Each must have been added previously."""
        for fingerprint, bucket, alt_bucket in np.column_stack(
            self._locate(hashes)
        ).tolist():
            if not self._swap((bucket, alt_bucket), fingerprint, 0):
                self._stash.remove(min(bucket, alt_bucket) << 16 | fingerprint)
