"""Preparing text corpora for training language models.

Each module holds one operation on a table of documents: its general form, which
keeps the caller's columns, and a report over a folder of captured tables.
Importing this package needs numpy and pyarrow beside Spark.
"""
