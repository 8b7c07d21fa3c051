"""Job visibility: which jobs are hidden, by which rule, for which partner and since when."""
