"""Readers and writers: table schemas, files, catalog tables, the audit log and incremental tables."""
