"""Column expressions shared by several operators."""

from verdant.functions.splits import split_bucket, split_name

__all__ = ["split_bucket", "split_name"]
