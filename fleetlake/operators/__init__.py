"""DataFrame-to-DataFrame operators: cleaning, quality, enrichment, summaries and analyses."""
