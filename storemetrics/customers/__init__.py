"""Customer analytics: customer value, browsing sessions and view-to-order attribution."""
