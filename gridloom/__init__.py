"""Raster analytics on Spark DataFrames: GeoTIFF folders, tiled layers, points and polygons."""

import sys

from pyspark import cloudpickle

from gridloom.grid import Grid, Layout

__all__ = ["Grid", "Layout"]

# Pickle this package by value so executors need NumPy and PyArrow installed, but not gridloom itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
