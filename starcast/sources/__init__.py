"""Readers for typed tables and delivered files, and a writer for predictions."""
