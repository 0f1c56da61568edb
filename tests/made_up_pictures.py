"""Helpers for writing PNG test files. All test images are synthetic."""

import struct
import zlib
from pathlib import Path

import numpy as np

GREY = 0
RGB = 2
PALETTE = 3
GREY_ALPHA = 4
RGBA = 6


def _png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def encode_png(
    samples: np.ndarray, colour_type: int = RGB, palette: np.ndarray | None = None
) -> bytes:
    """Encode samples indexed by row, column and channel as an 8-bit PNG."""
    height, width = samples.shape[:2]
    scanlines = b"".join(b"\0" + row.tobytes() for row in samples.astype(np.uint8))
    return b"".join(
        [
            b"\x89PNG\r\n\x1a\n",
            _png_chunk(
                b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)
            ),
            (
                b""
                if palette is None
                else _png_chunk(b"PLTE", palette.astype(np.uint8).tobytes())
            ),
            _png_chunk(b"IDAT", zlib.compress(scanlines)),
            _png_chunk(b"IEND", b""),
        ]
    )


def resize_nearest(rgb: np.ndarray) -> np.ndarray:
    """Resize to 224x224 by nearest-neighbour sampling at pixel centres and scale to [0, 1]."""
    rows = [int((i + 0.5) * rgb.shape[0] / 224) for i in range(224)]
    columns = [int((j + 0.5) * rgb.shape[1] / 224) for j in range(224)]
    return rgb[np.ix_(rows, columns)] / 255


def compute_quadrant_means(image: np.ndarray) -> list[float]:
    """Return the per-channel means of the four quadrants in row-major order."""
    halves = (slice(0, 112), slice(112, 224))
    return np.concatenate(
        [image[r, c].mean(axis=(0, 1)) for r in halves for c in halves]
    ).tolist()


def write_files(root: Path, files: list[dict]) -> None:
    """Write each record's ``content`` to its ``path`` under ``root``."""
    for file in files:
        (root / file["path"]).parent.mkdir(parents=True, exist_ok=True)
        (root / file["path"]).write_bytes(file["content"])
