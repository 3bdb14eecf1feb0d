"""Operators that turn crawled text into language-model training data.

Each module holds one operator with its own interface over DataFrames;
``jobs`` applies them to the tables of a data folder.
"""
