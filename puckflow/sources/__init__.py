"""Readers of landed documents and writers of exported results."""
