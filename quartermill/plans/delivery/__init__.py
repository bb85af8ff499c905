"""Report delivery jobs: the quarterly close, histories, backups, tables and exports."""
