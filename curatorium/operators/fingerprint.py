"""Perceptual hashes of decoded thumbnails, computed in Python workers over Arrow batches.

pHash: the image is sampled to 32x32 grey levels, transformed with a 2-D DCT-II, and the 8x8
lowest-frequency terms are compared with their median (after Zauner, 2010). dHash: the image
is sampled to 9x8 and each pixel is compared with its right neighbour. Each hash is 64 bits,
stored as a signed long. The DCT is a matrix product with a fixed basis, so NumPy is all that
is needed. Spark ships only the thumbnail columns to the workers (``mapInArrow``), one Arrow
batch at a time, and only the hashes come back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

OUT_SCHEMA = "title string, phash long, dhash long"


def _dct_basis(n: int) -> np.ndarray:
    k = np.arange(n)[:, None]
    x = np.arange(n)[None, :]
    basis = np.cos(np.pi * (2 * x + 1) * k / (2 * n))
    basis[0] *= 1 / np.sqrt(2)
    return basis * np.sqrt(2 / n)


_DCT32 = _dct_basis(32)


def _block_sums(images: np.ndarray, axis: int, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums over ``blocks`` near-equal runs of ``axis``, and how many lines each run has."""
    size = images.shape[axis]
    edges = np.linspace(0, size, blocks + 1).astype(int)
    starts, ends = np.minimum(edges[:-1], size - 1), np.maximum(edges[1:], edges[:-1] + 1)
    sums = [images.take(range(s, e), axis).sum(axis) for s, e in zip(starts, ends)]
    return np.stack(sums, axis), ends - starts


def _sample(images: np.ndarray, rows: int, cols: int) -> np.ndarray:
    """Area-averaged resampling of each image to ``rows`` x ``cols`` by splitting it into near-equal blocks."""
    by_row, heights = _block_sums(images, 1, rows)
    sums, widths = _block_sums(by_row, 2, cols)
    return sums / (heights[:, None] * widths[None, :])


def _bits_to_longs(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits.reshape(len(bits), 64), axis=1).view(">i8").astype(np.int64).ravel()


def _phashes(images: np.ndarray) -> np.ndarray:
    low = (_DCT32 @ _sample(images, 32, 32) @ _DCT32.T)[:, :8, :8].reshape(-1, 64)
    return _bits_to_longs(low > np.median(low, axis=1, keepdims=True))


def _dhashes(images: np.ndarray) -> np.ndarray:
    small = _sample(images, 8, 9)
    return _bits_to_longs(small[:, :, 1:] > small[:, :, :-1])


def phash(img: np.ndarray) -> int:
    return int(_phashes(img[None])[0])


def dhash(img: np.ndarray) -> int:
    return int(_dhashes(img[None])[0])


MAX_PIXELS = 1 << 21  # of images hashed at a time


def _hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes the readable images of each batch, those of equal size together."""
    for batch in batches:
        title, width, height, pixels = (batch.column(name) for name in ("title", "width", "height", "pixels"))
        w, h, n = (column.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) for column in (width, height, pixels.value_lengths()))
        ends, levels = np.cumsum(n), pixels.flatten()
        readable = np.flatnonzero((w > 0) & (h > 0) & (n == w * h))
        hashes = np.zeros((2, len(n)), dtype=np.int64)
        for size in np.unique(np.column_stack([h, w])[readable], axis=0):
            alike = readable[(h[readable] == size[0]) & (w[readable] == size[1])]
            area = int(size.prod())
            for part in np.array_split(alike, -(-len(alike) * area // MAX_PIXELS)):
                images = np.stack([levels.slice(end - area, area).to_numpy(zero_copy_only=False) for end in ends[part]])
                images = images.astype(np.float64).reshape(-1, *size)
                hashes[:, part] = _phashes(images), _dhashes(images)
        yield pa.RecordBatch.from_arrays([title.take(pa.array(readable)), pa.array(hashes[0, readable]), pa.array(hashes[1, readable])],
                                         names=["title", "phash", "dhash"])


def fingerprint_images(thumbnails: DataFrame) -> DataFrame:
    """``(title, phash, dhash)`` for each readable thumbnail ``(title, width, height, pixels)``;
    a thumbnail whose pixel count does not match its size, or that has none, is left out."""
    return thumbnails.select("title", "width", "height", "pixels").mapInArrow(_hash_batches, OUT_SCHEMA)
