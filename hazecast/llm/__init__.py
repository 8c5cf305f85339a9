"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame of documents with an integer `doc_id` and a string `text`; see `corpus` for null and duplicate
handling. `jobs` runs each operator on a directory of tables. Nothing else in the library depends on this package.
"""
