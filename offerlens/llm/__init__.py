"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package. Its operators read ``doc_id`` and ``text`` unless documented
otherwise, and ``jobs`` applies each of them to a data directory.
"""
