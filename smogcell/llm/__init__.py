"""Operators that prepare text, web pages, vectors and chats for language-model training.

Each module is one operator with its own docstring; `corpus_pipeline.py` at the
top of the repository chains five of them. Nothing else in the library imports
this package.
"""
