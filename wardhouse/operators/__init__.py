"""Generic DataFrame transformations with no hospital-specific logic."""
