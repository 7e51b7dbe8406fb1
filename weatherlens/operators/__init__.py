"""DataFrame operators of the service: reports, analyses and ingest steps."""
