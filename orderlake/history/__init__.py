"""Change tracking between extracts, between runs, and between the source and golden sales."""
