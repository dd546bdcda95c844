"""Readers of exported tables and the two stores the jobs write (keyed table, vector index)."""
