"""Reusable DataFrame operators shared by the jobs."""
