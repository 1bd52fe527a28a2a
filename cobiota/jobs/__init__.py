"""End-to-end jobs that modify the store or write files. Each can be rerun after an interruption."""
