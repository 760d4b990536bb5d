"""DataFrame operators of the cleaner and the scoring stage."""
