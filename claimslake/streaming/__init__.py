"""Draining landed files into bronze and applying new bronze rows to silver."""
