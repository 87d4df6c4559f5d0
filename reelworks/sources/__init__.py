"""Readers, writers and the shared scratch directory for intermediate results."""
