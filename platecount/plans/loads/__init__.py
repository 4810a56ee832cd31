"""Load fetched files into warehouse tables. Every load is idempotent and safe to restart."""
