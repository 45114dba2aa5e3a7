"""Compact serialization for arrays of mostly small integers, used to reduce shuffle size."""

import math
import zlib

import numpy as np

# Escape nibble marking a value outside the range -7 to 7.
ESCAPE = 15
SIZE_BYTES = 4


def pack(values: np.ndarray) -> bytes:
    """Encode signed integers as nibbles, append the zigzag-encoded outliers as byte planes, and Huffman-code both."""
    values = values.ravel()
    nibbles = np.zeros(len(values) + len(values) % 2, np.uint8)
    nibbles[: len(values)] = np.minimum(
        (values + ESCAPE // 2).view(f"u{values.itemsize}"), ESCAPE
    )
    outliers = values[np.flatnonzero(nibbles == ESCAPE)].astype(np.int64)
    byte_planes = (outliers << 1 ^ outliers >> 63).view(np.uint8).reshape(-1, 8).T
    compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS, strategy=zlib.Z_RLE)
    compressed = (
        compressor.compress(
            (nibbles[::2] | nibbles[1::2] << 4).tobytes() + byte_planes.tobytes()
        )
        + compressor.flush()
    )
    return len(values).to_bytes(SIZE_BYTES) + compressed


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of `pack` into a one-dimensional array."""
    size = int.from_bytes(packed[:SIZE_BYTES])
    data = np.frombuffer(
        zlib.decompress(packed[SIZE_BYTES:], -zlib.MAX_WBITS), np.uint8
    )
    nibble_pairs, byte_planes = np.split(data, [math.ceil(size / 2)])
    nibbles = (
        np.column_stack([nibble_pairs & 15, nibble_pairs >> 4])
        .ravel()[:size]
        .view(np.int8)
    )
    zigzag = byte_planes.reshape(8, -1).T.ravel().view(np.uint64)
    values = (nibbles - ESCAPE // 2).astype(np.int64)
    values[np.flatnonzero(nibbles == ESCAPE)] = (zigzag >> 1 ^ -(zigzag & 1)).view(
        np.int64
    )
    return values


def pack_sorted(values: np.ndarray) -> bytes:
    """Delta-encode and `pack` ascending integers, since the deltas are smaller than the values."""
    return pack(np.diff(values, prepend=0))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed))
