"""Text corpus preprocessing for language model training.

Document operators read ``doc_id`` (an integer) and ``text``, and follow these conventions:

- Null text is treated as an empty string. Operators that rewrite text preserve nulls.
- A document is a distinct ``(doc_id, text)`` pair. Rows that share both values are one
  document: they are not treated as duplicates of each other, and all get the same result.
- "Earlier" means a smaller id. Null ids sort last, and ties between different texts with
  the same id are broken by text hash.
- Each text is processed in full, so task memory is proportional to the longest text.
- Other columns pass through, but an output column overwrites an input column of the same name.
- Empty input produces an empty result with the usual schema.

Nothing else in playtide depends on this package.
"""
