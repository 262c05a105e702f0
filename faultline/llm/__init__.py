"""Operators that prepare text corpora for language-model training.

Each module holds one operator as DataFrame-in, DataFrame-out functions;
``jobs`` applies them to a folder of tables.
"""
