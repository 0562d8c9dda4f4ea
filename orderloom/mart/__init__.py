"""Monthly customer data mart: row definitions and change detection for incremental updates."""
