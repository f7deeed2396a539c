"""Readers for text files and stored tables, and writers for job output."""
