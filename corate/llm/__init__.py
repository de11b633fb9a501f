"""Text preprocessing for language model training: filtering, deduplication, tokenisation and sharding.

*Documents* are rows with ``doc_id`` and ``text`` columns. Unless an operator states otherwise:

* Each row is a separate document with its own result, even if its id is null or duplicated.
  If a result has a ``text_hash`` as well as the id, ``selection.exclude_docs`` can match it to its source rows.
* Null text is treated as empty, and text is never truncated.
* Other columns are not read, so their names cannot collide with output columns.
* Empty input produces an empty result.
"""
