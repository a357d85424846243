"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, each operator returns one
row per input row, treats null text as an empty string, and passes other columns through. An input column with
the same name as an output column is overwritten.
"""
