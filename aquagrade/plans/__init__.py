"""Grading pipelines composed from operators, with shared intermediate steps materialized once."""
