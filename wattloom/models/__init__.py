"""Models trained on historical readings: baselines, load shapes, forecasts and circuit types."""
