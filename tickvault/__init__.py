"""Market-data ingestion, analytics and alerting on Apache Spark."""

from tickvault.session import build_session, configure

__all__ = ["build_session", "configure"]
