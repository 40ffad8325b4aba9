"""DataFrame → DataFrame operators of the two flows."""
