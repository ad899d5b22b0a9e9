"""Operators that prepare text, page and vector tables for model training.

Each module holds one operator with a general interface and, beside it, the
job that applies it to the tables of a data folder.
"""
