"""Detect, log and report ocean shipment schedule changes with Apache Spark."""

__version__ = "0.1.0"
