"""Aviation sources: schemas, normalisation, readers, writers, ingest jobs and SQL views."""
