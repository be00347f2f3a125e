"""Text corpus preparation for language model training, from cleaning to packing and validation.

Every document operator takes a table with an integer ``doc_id`` and a ``text`` column, and follows these rules:

* Null text is treated as an empty string. Texts of any length are processed without truncation.
* Rows with the same ``doc_id`` and ``text`` are duplicates of one document, and each gets that document's result.
  A null ``doc_id`` is allowed and sorts last.
* Operators that add columns overwrite any existing column of the same name and pass the rest through unchanged.
* Empty input produces an empty result with the usual schema.
"""
