"""Read-only audits of topics, reader offsets, output folders and the landed table."""
