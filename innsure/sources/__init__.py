"""Declared source schemas, scans, staging files, JDBC reads and the warehouse table writer."""
