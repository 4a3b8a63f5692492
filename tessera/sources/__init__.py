"""Readers and writers: tables, JSON lines, delimited text, XML, zip, spreadsheets, JDBC."""
