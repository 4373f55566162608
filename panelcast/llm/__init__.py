"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of documents (an id and a text);
``queries.py`` applies them to a dataset folder.
"""
