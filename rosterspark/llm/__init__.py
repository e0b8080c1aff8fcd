"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Unless documented otherwise, words are delimited
by ASCII whitespace, null text is treated as empty, and an output column overwrites an input column
of the same name.
"""
