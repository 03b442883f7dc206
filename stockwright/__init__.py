"""Stock, purchasing and sales analytics for a wholesaler, built on Apache Spark."""

from stockwright.policy import Policy
from stockwright.session import build_session
from stockwright.sources.dataset import Dataset

__all__ = ["Dataset", "Policy", "build_session"]
