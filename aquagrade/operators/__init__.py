"""Reusable DataFrame transformations for plans, jobs and streams."""
