"""Small edge-case test inputs. All data is synthetic, including the corrupted files."""
