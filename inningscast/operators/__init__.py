"""DataFrame -> DataFrame building blocks for the archive, the requests and the feed."""
