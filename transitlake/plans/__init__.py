"""Jobs composed from the operators: marts, checks, ingestion, publishing, refresh."""
