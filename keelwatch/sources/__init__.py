"""I/O for input tables, persisted state, exports and scratch storage."""
