"""Column functions: payload decoding, event time, labels, lag and feed text."""
