"""DataFrame -> DataFrame operators: enrichment, marts, zone dimension
maintenance, data-quality checks, reports, approximate summaries, graph
analytics and models."""
