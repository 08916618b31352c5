"""DataFrame operators that return exact results regardless of group size or skew."""
