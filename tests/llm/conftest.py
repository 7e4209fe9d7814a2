"""The session and table folders that all tests share."""

from tests.conftest import small_dir, spark

__all__ = ["small_dir", "spark"]
