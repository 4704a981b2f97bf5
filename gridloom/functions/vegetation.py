"""Cloud flags and vegetation indices, for columns and for arrays inside a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bits of the quality band.
CLOUD_BIT = 0x8000
CIRRUS_BIT = 0x2000
CLOUD_BITS = CLOUD_BIT | CIRRUS_BIT

# What deliveries call the red, near-infrared and quality bands.
SCENE_BANDS = {"red": "B4", "nir": "B5", "qa": "BQA"}


def is_cloudy(qa: Column, bits: int = CLOUD_BITS) -> Column:
    """Whether any of the bits is set; null where the quality is unknown."""
    return qa.bitwiseAND(bits) != 0


def unless_cloudy(value: Column, qa: Column, bits: int = CLOUD_BITS) -> Column:
    """The value, or NoData under a cloud. Unknown quality masks nothing."""
    return F.when(is_cloudy(qa, bits), None).otherwise(value)


def ndvi(red: Column, nir: Column) -> Column:
    """Normalised difference vegetation index; null if a band is NoData or the two add up to 0."""
    red, nir = red.cast("double"), nir.cast("double")
    return F.try_divide(nir - red, nir + red)


def savi(
    red: Column, nir: Column, soil: float = 0.5, full_scale: float = 10_000
) -> Column:
    """Soil-adjusted vegetation index (Huete 1988) of bands in which ``full_scale`` is a reflectance of 1."""
    red, nir = red.cast("double"), nir.cast("double")
    return F.try_divide((1 + soil) * (nir - red), nir + red + soil * full_scale)


def is_cloudy_array(qa: np.ndarray, bits: int = CLOUD_BITS) -> np.ndarray:
    return (np.where(np.isnan(qa), 0, qa).astype(np.int64) & bits) != 0


def ndvi_array(red: np.ndarray, nir: np.ndarray) -> np.ndarray:
    with np.errstate(invalid="ignore", divide="ignore"):
        total = nir + red
        return np.where(total == 0, np.nan, (nir - red) / total)
