"""Table readers, typed reads, JDBC scans and file listings."""
