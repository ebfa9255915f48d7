"""Input readers, output writers and shared storage utilities."""
