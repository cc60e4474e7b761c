"""Operators for preparing text corpora for language-model training: removal
of repeated, near-duplicate, leaked and toxic text, extraction of page text,
tokenization and scoring.

Every operator takes a DataFrame and names the columns it reads; other
columns, whatever their names, do no harm. ``queries`` applies each operator
to the tables of a data folder.
"""
