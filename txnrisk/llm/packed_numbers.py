"""Pack runs of integers into binary values, dropping leading zero bytes. Spark arrays use eight bytes per element."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MASKS = np.array([256**width - 1 for width in range(9)], np.uint64)


def pack_runs(values: np.ndarray, run_lengths: np.ndarray) -> pa.BinaryArray:
    """Pack each run of integers into one binary value. Runs must be non-empty and values non-negative."""
    byte_width = (int(values.max()).bit_length() + 7) // 8
    packed = (
        values.astype("<u8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)[:, :byte_width]
        .copy()
    )
    offsets = np.append(0, np.cumsum(run_lengths) * byte_width).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(run_lengths),
        [None, pa.py_buffer(offsets), pa.py_buffer(packed.ravel())],
    )


def unpack_runs(
    packed_runs: pa.Array | pa.ChunkedArray, run_lengths: np.ndarray
) -> np.ndarray:
    """Unpack runs into one flat integer array. The runs may come from separate `pack_runs` calls."""
    byte_widths = np.repeat(
        pc.binary_length(packed_runs).to_numpy() // run_lengths, run_lengths
    )
    buffer = b"".join([*packed_runs.to_numpy(zero_copy_only=False), bytes(8)])
    strided_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=[1])
    return strided_view[np.cumsum(byte_widths) - byte_widths] & _MASKS[byte_widths]
