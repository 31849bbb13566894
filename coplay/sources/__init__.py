"""Readers and writers for raw text files, exports, warehouse tables and scratch storage."""
