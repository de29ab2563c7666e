"""Preparation of text corpora for language-model training: scans, classifiers,
deduplication, mixing and packing, each a Spark job over a table of documents,
pages or vectors.

Python tasks import this package, so executors need it on their path.
"""
