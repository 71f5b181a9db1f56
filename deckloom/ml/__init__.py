"""Feature encoding, models and their evaluation."""
