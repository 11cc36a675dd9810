"""Generic DataFrame operators with no hotel, feed or warehouse logic."""
