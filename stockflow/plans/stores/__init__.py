"""Jobs that build, merge and export the stored tables."""
