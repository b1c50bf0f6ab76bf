"""Jobs that store their results, and the resumable workflows that chain them."""
