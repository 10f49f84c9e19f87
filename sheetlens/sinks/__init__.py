"""Writers for exports: guarded CSV, table bundles, safe sheet names."""
