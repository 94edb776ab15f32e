"""Operators that prepare text corpora for language-model training.

Each module holds one operator as ``DataFrame -> DataFrame`` functions with
their own parameters; ``queries`` applies them to the corpus tables.
"""
