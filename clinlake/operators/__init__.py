"""DataFrame -> DataFrame operators: flattening, history, marts and audit."""
