"""Sources: raw JSON readers and the staging loaders built on them."""
