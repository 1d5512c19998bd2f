"""Operators that prepare text corpora for training language models.

Each module holds one operator working on any DataFrame with the named columns;
``queries`` applies them to the tables of a folder.
"""
