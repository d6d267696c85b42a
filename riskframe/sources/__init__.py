"""Readers, writers and the shared job workspace."""
