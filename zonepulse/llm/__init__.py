"""Preparing a text corpus for training language models.

Each module is one operator on a DataFrame of documents; ``queries`` applies
them to landed tables.  Text work that Spark's own functions cannot express
runs in Arrow functions on the executors; statistics over the corpus, joins and
grouping are DataFrame jobs.
"""
