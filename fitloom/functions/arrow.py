"""Convert batches of vectors between Arrow and NumPy on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack lists of length ``width`` as rows, skipping null lists. Null elements become NaN."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors) - vectors.null_count, width)


def to_lists(matrix: np.ndarray, valid_mask: np.ndarray | None = None) -> pa.ListArray:
    """Convert matrix rows to Arrow lists, inserting nulls where ``valid_mask`` is false."""
    if valid_mask is None:
        valid_mask = np.ones(len(matrix), dtype=bool)
    offsets = np.concatenate([[0], np.cumsum(valid_mask)]) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()),
        pa.array(matrix.ravel()),
        mask=pa.array(~valid_mask),
    )
