"""DataFrame-to-DataFrame transforms: pages, tracks, the contract, loads, charts and sketches."""
