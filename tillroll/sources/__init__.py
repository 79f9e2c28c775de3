"""Readers and writers of the star, result and model tables."""
