"""Row-wise column expressions that require no shuffle."""
