"""DataFrame-to-DataFrame operators: cleaning, merging, reports, analytics,
quality, versions, approximations, spatial joins, graphs and models."""
