"""DataFrame -> DataFrame operators of the attribution report, one module per stage."""
