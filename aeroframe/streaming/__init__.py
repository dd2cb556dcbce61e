"""Streaming jobs: route file ingest, running counts with state, record blocks as files arrive."""
