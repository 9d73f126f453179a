"""Readers and writers: stored tables, workbook listings and sheets, payload files, JDBC."""
