"""DataFrame transformations for pages, titles and links."""
