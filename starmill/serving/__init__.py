"""Dashboard metrics, computed solely from the Gold marts."""
