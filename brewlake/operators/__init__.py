"""DataFrame -> DataFrame operators of the medallion layers and the ops queries."""
