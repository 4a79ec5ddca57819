"""Corpus preparation for language-model training, on Spark.

Each module holds one operator over DataFrames of documents, web pages or
vectors; ``queries`` applies them to stored tables.
"""
