"""Readers and writers of catalog tables and files."""
