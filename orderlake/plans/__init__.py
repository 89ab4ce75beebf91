"""Named jobs over a source folder, and the layered refresh pipelines."""
