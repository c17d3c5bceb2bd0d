"""DataFrame-to-DataFrame operators: cleaning, reports, statistics and the delay model."""
