"""Serialize numeric arrays into one compressed value, for shuffles where one row per element would be too large."""

import numpy as np
import pyarrow as pa

_CODEC = "zstd"
_COUNT_DTYPE = np.dtype("<u4")


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize `arrays` as a header of their lengths followed by a compressed payload.

    Each array uses byte stream split encoding: the first byte of every element, then every second byte, and so on.
    This lets small values compress well regardless of dtype.
    """
    byte_planes = (
        np.ascontiguousarray(array)
        .view(np.uint8)
        .reshape(-1, array.itemsize)
        .T.tobytes()
        for array in arrays
    )
    return np.array(list(map(len, arrays)), _COUNT_DTYPE).tobytes() + pa.compress(
        b"".join(byte_planes), _CODEC, asbytes=True
    )


def unpack_arrays(packet: bytes | pa.Buffer, *dtypes: type) -> list[np.ndarray]:
    """Deserialize a packet written by `pack_arrays`, given the dtype of each array."""
    lengths = np.frombuffer(packet, _COUNT_DTYPE, len(dtypes)).tolist()
    widths = [np.dtype(dtype).itemsize for dtype in dtypes]
    ends = np.cumsum(np.multiply(lengths, widths))
    payload = pa.decompress(
        memoryview(packet)[len(dtypes) * _COUNT_DTYPE.itemsize :],
        ends[-1],
        _CODEC,
        asbytes=True,
    )
    byte_planes = np.split(np.frombuffer(payload, np.uint8), ends[:-1])
    interleaved = (
        np.stack(planes.reshape(width, length), axis=1)
        for planes, width, length in zip(byte_planes, widths, lengths)
    )
    return [
        array_bytes.ravel().view(dtype)
        for array_bytes, dtype in zip(interleaved, dtypes)
    ]
