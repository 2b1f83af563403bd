"""Wide reports and spreadsheets from entity-attribute-value tables, on Apache Spark."""

__version__ = "0.1.0"
