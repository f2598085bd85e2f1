"""Operators that prepare text, web pages and embeddings as training data.

Nothing else in the library imports this subpackage, so it can be left out of a
deployment that only runs the warehouse.
"""
