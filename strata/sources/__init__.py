"""Table specs, source readers, feed parsing and table storage."""
