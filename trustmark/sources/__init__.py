"""Readers for evidence tables, landed responses, definitions and status uploads."""
