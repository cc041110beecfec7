"""Parse each site's directory listings and detect which state archives have changed."""
