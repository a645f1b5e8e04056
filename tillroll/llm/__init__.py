"""Operators that turn a raw corpus into training data. No other subpackage depends on them."""
