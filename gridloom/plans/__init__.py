"""Idempotent end-to-end batch jobs that chain readers, operators and writers."""
