"""Expose Python's internal parser for regular expression syntax trees.

The standard library has no public API for these, so the private import is isolated here. The
module has had this name since Python 3.11, and is tested on 3.13. A node type added in a later
version only causes `trigram_index` to require fewer trigrams.
"""

from re import _parser as syntax

__all__ = ["syntax"]
