"""Structured Streaming jobs.

Rows may arrive days late and must still be processed, so no job uses a watermark. Each job stores
its checkpoint and tables in one directory, and resumes from it without losing or duplicating rows.
"""
