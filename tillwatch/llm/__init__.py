"""Text preprocessing for language model training: filtering, deduplication, mixing, formatting and tokenisation.

Operators take a DataFrame of documents with a ``text`` column and, where rows must reference each other, a
``doc_id`` column. Unless an operator's docstring says otherwise:

* null text is treated as an empty string, and text is never truncated;
* empty input produces an empty result with the usual schema;
* row-wise operators return every input row, including duplicates, with their output columns added.
  These overwrite input columns of the same name; all other columns pass through, including nulls.

Words, lines and shingles are compared by 64-bit hashes. Nothing else in the library imports this package.
"""
