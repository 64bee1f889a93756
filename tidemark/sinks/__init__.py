"""Writers: versioned tables, files, topics, JDBC and catalog tables."""
