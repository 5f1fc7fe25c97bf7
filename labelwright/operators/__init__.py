"""DataFrame transformations. Each operator processes all scopes at once."""
