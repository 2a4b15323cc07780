"""Models trained on historical emails: classifiers, segments, forecasts and suggestions."""
