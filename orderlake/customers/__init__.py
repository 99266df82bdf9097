"""Customer master data, identity resolution and order activity."""
