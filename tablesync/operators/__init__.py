"""DataFrame operators of a table copy and of the jobs around it."""
