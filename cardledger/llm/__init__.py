"""Operators that prepare text, vectors and conversations for language-model training."""
