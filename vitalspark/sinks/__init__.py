"""Writers for tables, the record store, JSON snapshots and CSV reports."""
