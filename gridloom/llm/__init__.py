"""Text corpus preparation for language models: filtering, deduplication, scoring, formatting and packing.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Nothing else in gridloom depends on this package.
"""
