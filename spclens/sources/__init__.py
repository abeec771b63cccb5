"""Source readers and table writers."""
