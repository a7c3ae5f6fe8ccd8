"""Readers and writers: tables, text files, coordinate files, line streams and sinks."""
