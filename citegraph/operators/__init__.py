"""DataFrame-to-DataFrame operators of the ranking job."""
