"""DataFrame operators: each takes and returns a DataFrame and only builds a plan."""
