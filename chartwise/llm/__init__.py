"""Operators that prepare text corpora for training language models.

Every module holds one operator with a general interface (a DataFrame and
column names in, a DataFrame out).  ``chartwise.llm.jobs`` applies each of them
to the tables of a folder with production parameters.
"""
