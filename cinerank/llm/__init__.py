"""Preparation of text corpora for language-model training.

Every module holds one operator on a table of documents (`doc_id`, `text`, `source`,
`lang`, ...) or web pages, and the job that applies it to a folder of Parquet tables.
"""
