"""Models trained on historical mismatches to classify and forecast new ones."""
