"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames; ``jobs`` applies them
to a folder of tables.
"""
