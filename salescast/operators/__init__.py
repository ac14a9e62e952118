"""DataFrame-to-DataFrame building blocks of the sales jobs."""
