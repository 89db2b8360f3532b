"""Text operators for preparing training corpora.

Each module holds one operator over a table of documents (``doc_id``,
``text``), embeddings or benchmark passages; ``queries`` applies them to the
tables of a folder. Operators read only the columns they name, so further
columns of the input, whatever their names, do no harm.
"""
