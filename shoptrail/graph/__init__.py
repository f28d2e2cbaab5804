"""DataFrame-based graphs of products, accounts and categories, derived from browsing events."""
