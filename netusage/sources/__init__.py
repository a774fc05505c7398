"""Readers and writers: landing tables, landed text files, report text, archives."""
