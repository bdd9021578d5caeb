"""Stage jobs and ready-to-run queries over a folder of listing tables."""
