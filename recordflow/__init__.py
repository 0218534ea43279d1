"""recordflow: a Spark engine for loading, checking and reporting on person records."""
