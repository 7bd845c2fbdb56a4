"""DataFrame transformations shared by batch jobs and streaming micro-batches."""
