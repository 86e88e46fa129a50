"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame of documents and names the columns it reads, so
other columns, whatever they are called, neither matter nor get in the way.
"""
