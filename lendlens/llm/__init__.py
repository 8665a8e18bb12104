"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- rows with a null or duplicate ``doc_id`` are processed like any other document;
- empty input produces an empty result with the usual schema;
- extra columns do not affect processing. When an operator adds columns to the documents, they
  overwrite existing columns of the same name.

Nothing else in the library imports this package.
"""
