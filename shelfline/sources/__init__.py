"""Readers and writers for table directories, feed files, text backups, databases and the web."""
