"""Pure DataFrame transformations that do not read the system clock or any files."""
