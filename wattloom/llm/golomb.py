"""Golomb coding of sorted integers with a power-of-two divisor (Rice, 1979).

Encoding n values uniformly distributed below u takes about log2(u / n) + 1.5 bits per value. The
output holds the value count, the remainder bit width, each delta's remainder in binary, and then
each delta's quotient in unary.
"""

import struct

import numpy as np

_HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty array of ascending uint64 values. Duplicates are allowed."""
    deltas = np.diff(values, prepend=np.uint64(0))
    bit_width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
    delta_bytes = deltas.astype("<u8").view(np.uint8).reshape(-1, 8)
    remainders = np.unpackbits(delta_bytes, axis=1, count=bit_width, bitorder="little")
    stop_positions = (
        np.cumsum((deltas >> np.uint64(bit_width)).astype(np.int64) + 1) - 1
    )
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    bits = np.concatenate([remainders.ravel(), quotients])
    return (
        struct.pack(_HEADER_FORMAT, len(values), bit_width)
        + np.packbits(bits).tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of `encode` back into the original values."""
    count, bit_width = struct.unpack_from(_HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    padded = np.zeros((count, 64), np.uint8)
    padded[:, :bit_width] = bits[: count * bit_width].reshape(count, bit_width)
    remainders = np.packbits(padded, axis=1, bitorder="little").view("<u8").ravel()
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum((quotients.astype(np.uint64) << np.uint64(bit_width)) | remainders)
