"""Readers and writers for the pipeline's tables."""
