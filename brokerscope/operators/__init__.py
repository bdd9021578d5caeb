"""DataFrame operators: ingest, flatten, repair, curate, reports and audits."""
