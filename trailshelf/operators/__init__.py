"""DataFrame transformations for text feature extraction, scoring and reporting."""
