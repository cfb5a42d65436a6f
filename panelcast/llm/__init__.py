"""Corpus preparation for language-model training: extraction, filtering, deduplication, tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise:

- every row is treated as a document, including duplicate rows and rows with a null ``doc_id``;
- null text is treated as empty, and texts are never truncated;
- empty input produces empty output with the usual schema;
- an output column overwrites any input column of the same name.
"""
