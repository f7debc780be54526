"""Operators that prepare a text corpus for training language models.

The rest of the library does not depend on this package. Its README describes each operator.

Unless documented otherwise, an operator returns one row per input row: the columns in `keep` (all by default)
followed by its output columns. An output column overwrites an input column of the same name. Duplicate rows get
identical results, and empty input produces empty output.
"""
