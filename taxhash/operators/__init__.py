"""DataFrame operators of the index explorer."""
