"""DataFrame-to-DataFrame operators on tiles, blocks, points and zones."""
