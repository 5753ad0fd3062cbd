"""Data sources: the ad log, its raw text, the dictionaries and stored geocoding responses."""
