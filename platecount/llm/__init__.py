"""Operators that prepare text corpora for training language models.

The rest of the library doesn't depend on this subpackage. Its entry points are in ``jobs``.
"""
