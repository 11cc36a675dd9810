"""Idempotent writers that are safe across job reruns and restarts."""
