"""Operators that prepare text, pages, conversations and vectors as training data."""
