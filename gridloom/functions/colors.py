"""Colour ramps that classify raster values."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

TRANSPARENT = "00000000"


@dataclass(frozen=True)
class ColorRamp:
    """Maps values to colours by inclusive upper bound. NoData and values above the last bound are transparent."""

    bounds: tuple[float, ...]
    colors: tuple[str, ...]

    @classmethod
    def parse(cls, text: str) -> ColorRamp:
        """Parse semicolon-separated ``bound:RRGGBBAA`` pairs. Bounds must be in ascending order."""
        matches = [
            re.fullmatch(r"\s*([^:]+):([0-9a-fA-F]{8})\s*", pair)
            for pair in text.split(";")
        ]
        if not all(matches):
            raise ValueError(
                f"a colour ramp is a list of bound:RRGGBBAA pairs, not {text!r}"
            )
        bounds = tuple(float(match[1]) for match in matches)
        if (
            not all(low <= high for low, high in zip(bounds, bounds[1:]))
            or len(bounds) > 255
        ):
            raise ValueError("a colour ramp has at most 255 bounds, in ascending order")
        return cls(bounds, tuple(match[2].lower() for match in matches))

    @property
    def palette(self) -> tuple[str, ...]:
        """The distinct colours, with transparent at index 0."""
        return tuple(dict.fromkeys((TRANSPARENT, *self.colors)))

    def color_of(self, value: Column) -> Column:
        """Return the value's colour as an ``RRGGBBAA`` hex string."""
        color = F.when(value.isNull(), TRANSPARENT)
        for bound, rgba in zip(self.bounds, self.colors):
            color = color.when(value <= bound, rgba)
        return color.otherwise(TRANSPARENT)

    def classify(self, values: np.ndarray) -> np.ndarray:
        """Return the palette index of each value."""
        palette = self.palette
        palette_indices = np.array(
            [palette.index(color) for color in (*self.colors, TRANSPARENT)], np.uint8
        )
        classes = np.zeros(values.shape, np.uint8)
        valid_mask = ~np.isnan(values)
        classes[valid_mask] = palette_indices[
            np.searchsorted(self.bounds, values[valid_mask])
        ]
        return classes


# Standard vegetation ramp: nine NDVI classes from pale yellow to dark green.
VEGETATION_RAMP = ColorRamp.parse(
    "0:ffffe5ff;0.1:f7fcb9ff;0.2:d9f0a3ff;0.3:addd8eff;0.4:78c679ff;0.5:41ab5dff;0.6:238443ff;0.7:006837ff;1:004529ff"
)
