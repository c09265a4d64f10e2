"""Source table readers and output writers."""
