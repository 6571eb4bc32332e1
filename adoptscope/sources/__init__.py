"""Table readers, landing CSV ingestion and CSV export."""
