"""End-to-end plans: the daily batch view, its backfill, ingestion and the serving layer."""
