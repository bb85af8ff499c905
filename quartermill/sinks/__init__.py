"""Sinks for period histories, versioned folders, snapshots, catalog and JDBC tables, CSV files and workbooks."""
