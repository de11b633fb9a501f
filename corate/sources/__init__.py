"""Input and output: typed tables, line formats, scratch space and stores with atomic batches."""
