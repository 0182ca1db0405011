"""Writers for snapshots, tables and CSV exports."""
