"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``; a few also
read ``lang`` or ``source``. Unless documented otherwise, null text is treated as empty, text is
never truncated, empty input produces empty output, and other columns are ignored regardless of
their names. Operators that filter documents pass those columns through unchanged.
"""
