"""Resampling of one block of cells inside a task.

Arrays are bands by rows by columns, with NaN for NoData. Positions are in fractional cells of that
array. NoData neighbours are left out and the other weights rescaled, and the result is NoData wherever
the cell under the position is, so masked areas neither shrink nor grow.
"""

from __future__ import annotations

import numpy as np

_MIN_WEIGHT = 0.001


def _bilinear(d):
    return 1 - d


def _cubic(d):
    """Cubic convolution (Keys 1981)."""
    return np.where(
        d < 1, (1.5 * d - 2.5) * d * d + 1, ((2.5 - 0.5 * d) * d - 4) * d + 2
    )


def _cubic_spline(d):
    return np.where(d < 1, (3 * d - 6) * d * d + 4, (2 - d) * (2 - d) * (2 - d)) / 6


def _lanczos(d):
    """Sinc under a three-lobe window (Duchon 1979)."""
    return np.sinc(d) * np.sinc(d / 3)


_KERNELS = {
    "bilinear": _bilinear,
    "cubic": _cubic,
    "cubic_spline": _cubic_spline,
    "lanczos": _lanczos,
}

# How many cells each method looks beyond the one under a position.
KERNEL_RADII = {
    "nearest": 0,
    "bilinear": 1,
    "cubic": 2,
    "cubic_spline": 2,
    "lanczos": 3,
    "average": 0,
    "mode": 0,
}
RESAMPLING_METHODS = tuple(KERNEL_RADII)
POOLING_METHODS = ("average", "mode")


def get_kernel_radius(method: str) -> int:
    if method not in KERNEL_RADII:
        raise ValueError(
            f"unknown sampling method {method!r}; choose from {', '.join(RESAMPLING_METHODS)}"
        )
    return KERNEL_RADII[method]


def _pad_with_nodata(cells: np.ndarray) -> np.ndarray:
    """The cells inside a border of NoData, which stands in for everything beyond them."""
    bands, height, width = cells.shape
    framed = np.full((bands, height + 2, width + 2), np.nan)
    framed[:, 1:-1, 1:-1] = cells
    return framed


def _padded_index(cell: np.ndarray, size: int) -> np.ndarray:
    return np.where((cell >= 0) & (cell < size), cell + 1, 0).astype(np.intp)


def _kernel_taps(
    position: np.ndarray, size: int, method: str
) -> tuple[np.ndarray, np.ndarray]:
    """Framed indexes and weights of the neighbours along one axis, one row per tap."""
    reach = KERNEL_RADII[method]
    cell = np.add.outer(np.arange(1 - reach, reach + 1), np.floor(position - 0.5))
    weights = _KERNELS[method](np.abs(position - (cell + 0.5)))
    return np.where(weights == 0, 0, _padded_index(cell, size)), weights


def _stack_values_and_mask(framed: np.ndarray) -> np.ndarray:
    present = ~np.isnan(framed)
    return np.stack([np.where(present, framed, 0.0), present])


def _weighted_mean(sums: np.ndarray, nearest: np.ndarray) -> np.ndarray:
    total, weight = sums
    usable = (weight >= _MIN_WEIGHT) & ~np.isnan(nearest)
    return np.divide(total, weight, out=np.full(total.shape, np.nan), where=usable)


def sample_points(
    cells: np.ndarray, x: np.ndarray, y: np.ndarray, method: str
) -> np.ndarray:
    """Values at scattered positions; ``x`` and ``y`` have one shape."""
    _, height, width = cells.shape
    framed = _pad_with_nodata(cells)
    nearest = framed[
        :, _padded_index(np.floor(y), height), _padded_index(np.floor(x), width)
    ]
    if method not in _KERNELS:
        return nearest
    planes = _stack_values_and_mask(framed).reshape(2, len(cells), -1)
    columns = list(zip(*_kernel_taps(x, width, method)))
    sums = sum(
        row_weight
        * sum(
            weight * planes.take(row * (width + 2) + col, axis=2)
            for col, weight in columns
        )
        for row, row_weight in zip(*_kernel_taps(y, height, method))
    )
    return _weighted_mean(sums, nearest)


def sample_grid(
    cells: np.ndarray, x: np.ndarray, y: np.ndarray, method: str
) -> np.ndarray:
    """Values where the columns at ``x`` cross the rows at ``y``, which can be found one axis at a time."""
    _, height, width = cells.shape
    framed = _pad_with_nodata(cells)
    nearest = framed.take(_padded_index(np.floor(y), height), axis=1).take(
        _padded_index(np.floor(x), width), axis=2
    )
    on_centres = method == "bilinear" and (x % 1 == 0.5).all() and (y % 1 == 0.5).all()
    if on_centres or method not in _KERNELS:
        return nearest
    planes = _stack_values_and_mask(framed)
    across = sum(
        weight * planes.take(col, axis=3)
        for col, weight in zip(*_kernel_taps(x, width, method))
    )
    sums = sum(
        weight[:, None] * across.take(row, axis=2)
        for row, weight in zip(*_kernel_taps(y, height, method))
    )
    return _weighted_mean(sums, nearest)


def sample(cells: np.ndarray, x: np.ndarray, y: np.ndarray, method: str) -> np.ndarray:
    """Values at a matrix of positions. A single row of ``x`` with a single column of ``y`` stands for a lattice."""
    if x.shape[0] == 1 and y.shape[1] == 1:
        return sample_grid(cells, x[0], y[:, 0], method)
    with np.errstate(invalid="ignore"):
        return sample_points(cells, *np.broadcast_arrays(x, y), method)


def pool_by_bin(
    values: np.ndarray, bins: np.ndarray, size: int, method: str
) -> np.ndarray:
    """The mean or the most frequent (lowest on a tie) of the data values that fall in each of ``size`` bins."""
    data = ~np.isnan(values)
    values, bins = values[data], bins[data]
    pooled = np.full(size, np.nan)
    if method == "average":
        counts = np.bincount(bins, minlength=size)
        return np.divide(
            np.bincount(bins, values, size), counts, out=pooled, where=counts > 0
        )
    if len(values):
        classes, codes = np.unique(values, return_inverse=True)
        pairs, votes = np.unique(bins * len(classes) + codes, return_counts=True)
        pairs = pairs[np.argsort(-votes, kind="stable")]
        filled, best = np.unique(pairs // len(classes), return_index=True)
        pooled[filled] = classes[pairs[best] % len(classes)]
    return pooled
