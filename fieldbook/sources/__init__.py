"""Readers, line parsers, writers and catalog helpers."""
