"""Row-wise column functions that do not trigger a shuffle."""
