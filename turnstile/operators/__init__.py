"""DataFrame -> DataFrame operators of the turnover pipeline."""
