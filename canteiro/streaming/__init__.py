"""Jobs that keep their results up to date while extracts arrive."""
