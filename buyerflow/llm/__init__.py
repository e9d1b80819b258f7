"""Operators that prepare text and vectors for training language models.

Input DataFrames need `doc_id` and `text` columns, plus `source` or `lang` where documented.
Nothing else in the library depends on this package.
"""
