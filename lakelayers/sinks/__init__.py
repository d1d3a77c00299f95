"""Writers of the three layers' stored tables."""
