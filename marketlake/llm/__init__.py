"""Operators that turn a corpus into language model training data. Nothing else in the library depends on them."""
