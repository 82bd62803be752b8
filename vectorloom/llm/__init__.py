"""Operators that turn raw text and web pages into language-model training data.

Each module holds one operator over a ``documents``-like frame (``doc_id``, ``text``); ``queries``
applies them to a folder of tables. The modules depend on the rest of the library, never the
other way round, so this package can be left out of an installation.
"""
