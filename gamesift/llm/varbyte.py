"""Stream VByte encoding of unsigned 32-bit integers with separate control bytes (Lemire, Kurz and Rupp, 2018).

Each integer takes one to four little-endian data bytes. A control byte stores the byte length minus one of four
integers, using two bits each and starting from the lowest bits. The last group of four is zero-padded.
"""

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
# Maps each control byte to a mask of the stored bytes among the 16 bytes of its four integers.
_STORED_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def encode(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Encode the integers and return the control bytes and data bytes."""
    padded = np.zeros(-(-len(numbers) // 4) * 4, "<u4")
    padded[: len(numbers)] = numbers
    extra_bytes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(extra_bytes[idx::4] << shift for idx, shift in enumerate(_SHIFTS))
    return (
        control.tobytes(),
        padded.view(np.uint8)[_stored_byte_indices(control)].tobytes(),
    )


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode `count` integers from the control bytes and data bytes."""
    padded = np.zeros(16 * len(control), np.uint8)
    padded[_stored_byte_indices(np.frombuffer(control, np.uint8))] = np.frombuffer(
        data, np.uint8
    )
    return padded.view("<u4")[:count]


def _stored_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))
