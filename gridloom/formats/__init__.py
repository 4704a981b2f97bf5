"""The bytes of GeoTIFF and PNG files, read and written in parts inside tasks."""
