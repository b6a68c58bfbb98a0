"""Arrow arrays made from numpy arrays without a Python object per value."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def binaries(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """``values`` as one binary per start, each up to the next start."""
    ends = np.append(starts, len(values)) * values.itemsize
    buffers = [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), buffers).cast(pa.binary())
