"""DataFrame transformations that do not depend on input or output paths."""
