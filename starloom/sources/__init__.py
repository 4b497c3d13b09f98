"""Sources for incremental loads: file directories, catalog tables and relational databases."""
