"""Operators that prepare a text corpus for training a language model.

Operators take a DataFrame of documents with at least ``doc_id`` and ``text``. Extra columns may
have any name; when they are passed through, an output column overwrites an input column of the same
name. Empty input produces empty output. The rest of the library does not depend on this package.
"""
