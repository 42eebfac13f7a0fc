"""Prepare web pages and documents as training data for language models.

Operators take a DataFrame with a ``text``, ``html`` or ``url`` column. Unless documented otherwise, they preserve all
input rows (including duplicates) and columns, and add their output columns, replacing any input column of the same
name. Empty input produces an empty result. :mod:`shoplens.llm.reports` runs each operator on a data directory.
"""
