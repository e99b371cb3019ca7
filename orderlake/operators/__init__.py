"""DataFrame -> DataFrame operators. None triggers a Spark action."""
