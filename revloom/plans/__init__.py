"""Jobs that maintain the warehouse tables: ingestion, builds, merges and failure recovery."""
