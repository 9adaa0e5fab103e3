"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames of documents or web pages;
``queries`` applies them to the tables of a folder.
"""
