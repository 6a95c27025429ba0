"""Text corpus preprocessing for language model training.

The operators take a table with a 64-bit ``doc_id`` and a string ``text``. Unless documented
otherwise, they all handle edge cases the same way:

* Null text is treated as an empty string, and text is never truncated.
* Null ids sort last. Ties between rows with the same id are broken by a hash of the text.
* Each input row produces its own result, so duplicate rows produce duplicate results.
* Empty input produces an empty result with the usual schema.
* Other columns pass through, except that an output column overwrites one with the same name.

Nothing else in the library imports this package.
"""
