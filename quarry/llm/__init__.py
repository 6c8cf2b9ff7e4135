"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface of its own;
``jobs`` applies them to whole tables of a folder.
"""
