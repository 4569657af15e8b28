"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames of documents or pages, and the
job that applies it to a folder of tables.
"""
