"""DataFrame-to-DataFrame operators of the batch panel and the feed."""
