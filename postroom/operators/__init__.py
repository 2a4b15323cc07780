"""DataFrame transformations that flatten, enrich, filter and merge messages."""
