"""Readers and writers for text files, file-based tables, database tables and saved models."""
