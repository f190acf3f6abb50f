"""Models, marts, checks, ingestion, builds and the runnable jobs."""
