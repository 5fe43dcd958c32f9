"""DataFrame-to-DataFrame transformations that do not access the system clock or file paths."""
