"""Readers, writers and the shared storage that jobs publish to."""
