"""Batch jobs that fetch and compare data, store the results and publish alerts."""
