"""Operators that clean, label and mix text for training corpora."""
