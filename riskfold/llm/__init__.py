"""Operators for preparing language-model training text on Spark.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and metadata) or web pages; ``jobs`` applies them to stored tables. Operators
read only the columns they name, so extra columns never clash with theirs.
"""
