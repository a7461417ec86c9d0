"""Reports over the stored history: data quality, energy use and sketches."""
