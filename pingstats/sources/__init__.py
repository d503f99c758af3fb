"""Feed and store readers and writers."""
