"""DataFrame transformations, from listing pages to enriched trips."""
