"""Starcast: an end-to-end Spark pipeline that predicts a user's star rating for a business."""

__version__ = "0.1.0"
