"""Input readers, delivery validation and output writers."""
