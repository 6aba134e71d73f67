"""Readers: stored tables, CSV text, landing folders and message feeds."""
