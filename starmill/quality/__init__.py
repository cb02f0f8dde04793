"""Data-quality checks. Each returns a report; :func:`starmill.quality.rules.require_passed` enforces it."""
