"""Readers for the raw inputs and the lake's declared datasets."""
