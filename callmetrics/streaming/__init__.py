"""Continuous and incremental maintenance of the model tables."""
