"""Readers for the input tables, the reporting API and the warehouse."""
