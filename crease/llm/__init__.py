"""Preparation of text corpora for language-model training.

Each module holds one operator with its own general interface, and one job that applies it to
the tables of a folder (``documents``, ``pages``, ``benchmark``, ``labels``). The operators take
column names as arguments, return new DataFrames and never change their input.
"""
