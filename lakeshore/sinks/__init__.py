"""Writers: files, path tables, JDBC, schema checks and atomic report refreshes."""
