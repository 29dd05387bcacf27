"""DataFrame-to-DataFrame operators: planning, chains, fills, update log, reports."""
