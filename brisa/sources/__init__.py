"""Readers: the declared project tables, raw files, and the landed text files."""
