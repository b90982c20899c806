"""CRC-32 of many byte strings at once, column by column."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import numpy as np

# Strings beyond this length are cut into rows of this many bytes.
ROW_BYTES = 256


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_TABLE = _byte_table()


def _update(register: np.ndarray, column: np.ndarray | int = 0) -> np.ndarray:
    return _TABLE[(register ^ column) & 0xFF] ^ (register >> 8)


def _over_columns(matrix: np.ndarray, register: np.ndarray) -> np.ndarray:
    for column in np.ascontiguousarray(matrix.T):
        register = _update(register, column)
    return register


def _row_of_zeros() -> np.ndarray:
    """What ``ROW_BYTES`` zero bytes make of each value of each of a register's four bytes."""
    register = np.left_shift(*np.meshgrid(np.arange(256, dtype=np.uint32), np.arange(0, 32, 8, dtype=np.uint32)))
    for _ in range(ROW_BYTES):
        register = _update(register)
    return register


_ZEROS = _row_of_zeros().tolist()


def crc32_of_equal_lengths(matrix: np.ndarray) -> np.ndarray:
    """CRC-32 of each row of a two-dimensional ``uint8`` array."""
    n, length = matrix.shape
    rest = length % ROW_BYTES
    register = _over_columns(matrix[:, :rest], np.full(n, 0xFFFFFFFF, np.uint32))
    if length > rest:
        # The rows of a long string are taken side by side; a CRC is linear, so they add up in order.
        rows = _over_columns(matrix[:, rest:].reshape(-1, ROW_BYTES), np.zeros(n * (length // ROW_BYTES), np.uint32)).reshape(n, -1)
        a, b, c, d = _ZEROS
        for i, own in enumerate(rows.tolist()):
            x = int(register[i])
            for row in own:
                x = a[x & 255] ^ b[x >> 8 & 255] ^ c[x >> 16 & 255] ^ d[x >> 24] ^ row
            register[i] = x
    return register ^ np.uint32(0xFFFFFFFF)


def crc32_of(strings: Iterable[bytes]) -> dict[bytes, int]:
    """CRC-32 of each distinct string; those of equal length share an array."""
    buckets = defaultdict(list)
    for string in strings:
        buckets[len(string)].append(string)
    found = {}
    for length, bucket in buckets.items():
        matrix = np.frombuffer(b"".join(bucket), np.uint8).reshape(len(bucket), length)
        found.update(zip(bucket, crc32_of_equal_lengths(matrix).tolist(), strict=True))
    return found
