"""Writers for reports and predictions."""

__all__ = []
