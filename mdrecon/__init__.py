"""mdrecon: reconciliation and data-quality scoring of master-data migrations on Spark."""

__version__ = "0.1.0"
