"""Readers of landing inputs and the published-table store."""
