"""Operators that turn raw text, pages and vectors into training data for language models.

Each module holds one operator on DataFrames and the job that applies it to
the tables of a data folder.
"""
