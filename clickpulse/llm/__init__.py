"""Preparation of text, vectors and pages for language-model training.

Every operator takes and returns DataFrames.  ``queries`` holds the jobs that
apply one operator to a whole stored table.
"""
