"""DataFrame-to-DataFrame operators, independent of the collision domain."""
