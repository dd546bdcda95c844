"""DataFrame-to-DataFrame steps: ingest, versions and upserts, timeline, embedding, search and
clustering."""
