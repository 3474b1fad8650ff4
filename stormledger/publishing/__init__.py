"""Release, read and audit the published site, which consists of one JSON shard per year and an index."""
