"""Reports over the silver and gold models, implemented as DataFrame transformations."""
