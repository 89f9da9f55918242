"""Column-level functions: text normalisation, URLs and paths, and the HTML helper."""
