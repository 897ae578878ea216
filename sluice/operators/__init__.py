"""DataFrame -> DataFrame operators of the gate."""
