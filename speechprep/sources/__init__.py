"""Readers and writers: typed tables, resource files, catalogues, records."""
