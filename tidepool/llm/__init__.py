"""Preparation of large text corpora for language-model training.

Each module holds one operator, as functions from DataFrame to DataFrame, and the
job that applies it to the whole ``documents`` table.  ``tables``, ``words`` and
``tokens`` hold what several operators share.
"""
