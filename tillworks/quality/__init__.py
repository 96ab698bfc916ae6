"""Data quality checks that detect source problems before they cause load failures."""
