"""Operators that turn a raw text corpus into training data for language models.

Text operators read the columns ``doc_id`` and ``text``; vector operators read ``vec_id`` and ``embedding``.
The following rules apply to all operators; see each operator's docstring for any others.

* Null text is treated as an empty string, and texts are never truncated.
* Other columns are only read when explicitly specified, so they may have any name. Operators that return
  the input documents pass these columns through unchanged.
* Empty input produces an empty result with the usual schema.
* Intermediate tables are written to ``spark.checkpoint.dir``, and all randomness comes from seeded hashes,
  so results are unaffected by executor loss or repartitioning.
"""
