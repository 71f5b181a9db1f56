"""Text corpus preparation for LLM training: extraction, filtering, deduplication, scoring and mixing.

The transformations take DataFrames, and `jobs` applies them to an input directory. No other part of the library
imports this package.
"""
