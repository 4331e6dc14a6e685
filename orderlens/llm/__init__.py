"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (or web pages):
quality scoring, exact and near duplicate removal, benchmark decontamination,
surrogates for personal data, secret scans, tokenisation and archive files.
Operators take and return DataFrames; :mod:`orderlens.llm.jobs` applies them
to the tables under a folder.
"""
