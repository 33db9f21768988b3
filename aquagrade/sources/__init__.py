"""Input table readers and atomic output writers, so a failure never leaves a partial output."""
