"""Preparing text for language-model training: filtering, de-duplication, mixing, scoring and packing.

Every operator takes a table of documents (``doc_id``, ``text``, ``lang``, ``source`` and any
further columns) and returns a DataFrame. A null text counts as empty. Intermediate tables are
written below the folder named by ``spark.checkpoint.dir``.
"""
