"""Operators for preparing text corpora and conversations for language-model training.

Each module holds one operator with its own interface; :mod:`featurewright.llm.corpus` applies
them to the tables of a folder.
"""
