"""DataFrame -> DataFrame operators of the expression summary."""
