"""Source readers, the versioned table store and the JDBC connector."""
