"""Text corpus preprocessing for language model training.

The operators take and return DataFrames. Most read a table of documents with an integer ``doc_id``
and a ``text`` column; they select only the columns they need, so other columns may have any name.
Nothing else in the library depends on this package.
"""
