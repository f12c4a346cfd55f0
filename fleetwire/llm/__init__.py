"""Operators that prepare text for training language models.

Each module holds one operator over ``documents`` (``doc_id``, ``text``),
``pages`` or ``labels``, with a function ``(spark, tables_dir)`` that applies it
to a whole table. Nothing else in the library imports this subpackage.
"""
