"""Preparation of text corpora for training language models.

Every module holds one operator as a function from DataFrame to DataFrame;
`queries` applies them to tables of documents, pages, labels and benchmark
items.
"""
