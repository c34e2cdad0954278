"""Writers for result tables, text exports and snapshots."""
