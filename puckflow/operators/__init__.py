"""DataFrame-to-DataFrame operators: flattening, credits, upserts, summaries,
reports and quality checks."""
