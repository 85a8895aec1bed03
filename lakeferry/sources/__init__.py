"""Readers and writers for lake tables, the metadata database, catalogs, folders and feeds."""
