"""Diagnostic reports that explain mismatches between the feed and the warehouse."""
