"""DataFrame transformations used by the refresh and publishing pipelines."""
