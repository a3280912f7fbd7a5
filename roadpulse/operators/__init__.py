"""DataFrame -> DataFrame operators over events and landed feed features."""
