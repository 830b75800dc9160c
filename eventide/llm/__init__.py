"""Preparing text corpora for language-model training, as Spark DataFrame jobs.

Nothing else in the library imports this subpackage. ``jobs`` holds the
ready-made jobs of (spark, data_dir); every other module holds one operator.
"""
