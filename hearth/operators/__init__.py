"""DataFrame-to-DataFrame operators: cleaning, model loads, reports, logs."""
