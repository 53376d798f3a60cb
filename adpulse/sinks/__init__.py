"""Writers: files, JDBC, the versioned key-value store and console reports."""
