"""Readers and writers: input tables, dump files, text files and published outputs."""
