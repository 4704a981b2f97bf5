"""Structured Streaming jobs that keep layers and result tables up to date.

The jobs accept any streaming DataFrame. Read files with :func:`gridloom.sources.files.create_file_stream_reader`,
which never skips a file because of its age.
"""
