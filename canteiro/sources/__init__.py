"""Readers and sinks: landed tables, CSV extracts, workbooks, saved pages, exports."""
