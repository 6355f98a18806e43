"""Readers and writers: tables, stop lists, PDF records, stage text folders, lexicon files."""
