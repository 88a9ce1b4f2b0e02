"""Readers and writers: line tables, whole files, text files on disk, and model tables."""
