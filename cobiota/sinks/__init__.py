"""Writers for formats that other tools read."""
