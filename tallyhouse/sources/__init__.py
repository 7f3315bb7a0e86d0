"""Readers and writers for CSV feeds, the warehouse, exports, databases and scratch space."""
