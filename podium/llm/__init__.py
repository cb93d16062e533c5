"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames; :mod:`podium.llm.jobs` applies
them to the tables of a corpus folder. Nothing else in the library depends on
this package.
"""
