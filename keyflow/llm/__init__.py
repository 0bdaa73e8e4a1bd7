"""Preparing text corpora for language-model training.

Quality rules, near-duplicate and repeated-passage removal, secret scans,
URL verdicts, language identification, quality scoring, tokenization,
packing into training sequences and exact vector search.  Every operator
takes and returns DataFrames; :mod:`keyflow.llm.jobs` runs each over landed
tables.
"""
