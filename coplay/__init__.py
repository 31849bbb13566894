"""Item-to-item recommendation and its offline evaluation, as Spark jobs."""

__version__ = "0.1.0"
