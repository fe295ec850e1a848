"""End-to-end jobs that read tables by path and chain the operators."""
