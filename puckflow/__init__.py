"""puckflow: Spark jobs that turn landed ice-hockey game feeds into normalised
tables, keep them current, check them and report on them."""

__version__ = "0.1.0"
