"""Readers and writers: files, catalog tables, JDBC databases, document folders and topics."""
