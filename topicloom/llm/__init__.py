"""Text corpus preprocessing for language model training.

Documents are rows with an integer ``doc_id`` and a ``text``. Both are nullable, and duplicate rows
are allowed. Operators that pass through input columns preserve all of them, except that an output column
replaces an input column of the same name. ``queries`` applies each operator to a directory of tables.
"""
