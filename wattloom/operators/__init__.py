"""DataFrame transformations. Unless noted, each supports both batch and streaming input."""
