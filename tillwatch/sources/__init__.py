"""Readers, writers and the shared workspace for intermediate results."""
