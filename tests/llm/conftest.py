from tests.conftest import scratch, spark  # the shared session

__all__ = ["scratch", "spark"]
